"""Tables as lists of dictionaries, and the rule tables applied to single values, for plain versions of the jobs."""

import math
from functools import cache

import pyarrow.parquet as pq


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(value):
    """A value that equals itself, also when it is NaN."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def distinct(records):
    return list({tuple(map(same, r.values())): r for r in records}.values())


@cache
def _rules(folder):
    finding = sorted((r["rule_id"], r["match_kind"], r["pattern"], r["replacement"]) for r in rows(folder, "recode_rules") if r["rule_set"] == "standard" and r["column_name"] == "finding")
    values = sorted(((r["rule_id"], r["column_name"], r["raw_value"], r["standard_value"]) for r in rows(folder, "value_rules")), key=lambda r: r[0])
    return finding, values


def standard(folder, column, value):
    finding, values = _rules(folder)
    if value is None:
        return None
    if column == "finding":
        for _, kind, pattern, new in finding:
            value = new if (value == pattern if kind == "equals" else pattern in value) else value
        return value
    value = value.strip(" ") if column == "sex" else value
    for _, name, raw, new in values:
        value = new if name == column and value == raw else value
    return value


def country(location):
    return ((location or "").rsplit(",", 1)[-1].strip(" ")) or None


def near(found, wanted, digits=9):
    """Equal rows in any order, with decimals equal to so many digits."""
    def key(r):
        return tuple((v is not None, round(v, digits) if isinstance(v, float) else v) if not isinstance(v, list) else (True, tuple(v)) for v in r)

    return sorted(map(key, found), key=repr) == sorted(map(key, wanted), key=repr)
