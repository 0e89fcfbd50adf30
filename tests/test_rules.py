"""Sequences searched for by rules, against a walk over each device's events."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import model as M
import pytest

from eventflow.operators import rules
from eventflow.plans import jobs

MINUTES = {"10 minutes": 10, "5 minutes": 5, "30 minutes": 30}


def walked(events, rule):
    """Every match of a rule, one try after another."""
    meets = lambda e, step: e[rules.FIELDS[step.field][0]] == step.value
    by_device = defaultdict(list)
    for e in events:
        by_device[e["device"]].append(e)
    for device, own in by_device.items():
        for i, first in enumerate(own):
            at = i if meets(first, rule.steps[0]) else None
            for step in rule.steps[1:]:
                if at is None:
                    break
                later = range(at + 1, len(own)) if step.how == "later" else range(at + 1, min(at + 2, len(own)))
                at = next((k for k in later if meets(own[k], step)), None)
            if at is not None and own[at]["arr_us"] - first["arr_us"] < MINUTES[rule.limit] * 60_000_000:
                yield rule.name, device, first["source_partition"], first["seq"], own[at]["source_partition"], own[at]["seq"]


def test_device_alerts(spark, base):
    events = M.ordered_events(base)
    want = Counter(m for rule in rules.read_rules(spark, str(jobs.DEVICE_ALERTS)) for m in walked(events, rule))
    assert Counter(map(tuple, jobs.pattern_rules_job(spark, base).collect())) == want and want


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"name": ""}, "name of its own"),
        ({"steps": []}, "steps"),
        ({"within": "1 minute"}, "steps"),
        ({"steps": [{"type": 0}, {"type": 1}]}, "next or later"),
        ({"steps": [{"type": "0"}]}, "type int"),
        ({"steps": [{"colour": 1}]}, "unknown field"),
        ({"steps": [{"type": 0}, {"next": {"type": 1, "name": "a"}}]}, "exactly one field"),
    ],
)
def test_invalid_rules_are_errors(change, complaint):
    rule = {"name": "r", "limit": "1 minute", "steps": [{"type": 0}]}
    assert len(rules.parse_rules(json.dumps([rule]))) == 1
    with pytest.raises(ValueError, match=complaint):
        rules.parse_rules(json.dumps([rule | change]))
