"""Schema mutations: every field path removed, nulled and given each wrong JSON type.

Records are generated from the shapes (all optional fields present, one
element per array) and made up for the test; acceptance is compared with the
plain-Python model of the rules.  All mutations of a shape share one body.
"""

import copy
import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from railfeed import schemas as S
from railfeed.functions.shapes import BOOLEAN, DOUBLE, INT, STRING, Arr, Struct
from railfeed.plans import catalog as C
from tests import model


def sample_value(t):
    if isinstance(t, Struct):
        return {f.json_key: sample_value(f.type) for f in t.fields}
    if isinstance(t, Arr):
        return [sample_value(t.elem)]
    return {STRING: "x", BOOLEAN: True, INT: 7, DOUBLE: 1.5}[t]


WRONG = [None, 3, 2.5, "text", "12", True, {"a": 1}, [1], []]


def paths(t, prefix=()):
    if isinstance(t, Struct):
        for f in t.fields:
            p = prefix + (f.json_key,)
            yield p
            yield from paths(f.type, p)
    elif isinstance(t, Arr):
        yield from paths(t.elem, prefix + (0,))


def mutations(record, spec):
    out = []
    for p in paths(spec):
        *head, last = p
        for value in ["<remove>", *WRONG]:
            r = copy.deepcopy(record)
            node = r
            for k in head:
                node = node[k]
            if value == "<remove>":
                if isinstance(last, int):
                    continue
                del node[last]
            else:
                node[last] = value
            out.append(r)
    return out


def write_body(folder, elements):
    os.makedirs(folder, exist_ok=True)
    t = pa.table({
        "response_id": [0], "fetched_at": [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)],
        "received_at": [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)], "status_code": [200],
        "content_type": ["application/json"], "body": [json.dumps(elements)],
    })
    pq.write_table(t, os.path.join(folder, "feed_responses.parquet"))


def test_disruption_and_calamity_mutations(spark, scratch):
    elements = []
    for spec in (S.DISRUPTION_V3, S.CALAMITY):
        base = sample_value(spec)
        elements += [base] + mutations(base, spec)
    write_body(scratch, elements)
    expected = {(0, i): model.kind(model.loads(json.dumps(e))) for i, e in enumerate(elements)}
    got = {(r.response_id, r.pos): r.kind for r in C.decode_union(spark, scratch).collect()}
    assert got == expected
    assert sum(1 for k in expected.values() if k) > 50 and sum(1 for k in expected.values() if not k) > 50


def test_legacy_mutations(spark, scratch):
    base = sample_value(S.DISRUPTION_WRAPPER_V2)
    base["verstoring"]["type"] = "STORING"
    elements = [base] + [m for m in mutations(base, S.DISRUPTION_WRAPPER_V2)
                         if not (m.get("verstoring") and isinstance(m["verstoring"], dict)
                                 and isinstance(m["verstoring"].get("type"), str)
                                 and m["verstoring"]["type"] not in S.V2_TYPE_CODES)]
    os.makedirs(scratch, exist_ok=True)
    t = pa.table({"response_id": [0], "fetched_at": [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)],
                  "body": [json.dumps({"links": {}, "payload": elements, "meta": {}})]})
    pq.write_table(t, os.path.join(scratch, "legacy_responses.parquet"))
    expected = {
        i for i, e in enumerate(elements) if model.fits(model.loads(json.dumps(e)), S.DISRUPTION_WRAPPER_V2)
    }
    got = {r.pos for r in C.v2_translate(spark, scratch).collect()}
    assert got == expected
