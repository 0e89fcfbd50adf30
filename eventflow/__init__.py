"""eventflow: Spark-native jobs over JSON message topics.

Composable ``DataFrame -> DataFrame`` operators that stage raw JSON
messages read from a partitioned log, aggregate them by key over
arrival-time and event-time windows, decide lateness under several
watermark policies, keep running totals as an add/retract changelog and
match event sequences such as "A, immediately B, later C".
"""

__version__ = "0.1.0"
