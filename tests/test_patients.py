"""Patient jobs against plain Python versions, on tables with NULLs, repeats and shuffled rules."""

import random
from collections import defaultdict

from cohortkit.jobs import patients
from cohortkit.operators.linkage import linked_groups, neighbour_links
from cohortkit.operators.matching import match_cases
from cohortkit.operators.survival import survival_curves
from plain_tables import country, near, rows, standard


def by_patient(folder):
    found = defaultdict(list)
    for r in rows(folder, "xray_metadata"):
        found[r["patientid"]].append(r | {c: standard(folder, c, r[c]) for c in ("finding", "sex", "survival", "went_icu")} | {"country": country(r["location"])})
    return found


def known(records, column):
    return {r[column] for r in records} - {None}


def only(values):
    return next(iter(values)) if len(values) == 1 else None


def test_patient_table(spark, odd_dir):
    wanted = []
    for p, rs in by_patient(odd_dir).items():
        first = lambda c, order: next((v for v in order if v in known(rs, c)), None)
        wanted.append((p, len(known(rs, "filename")), sorted(known(rs, "finding")), only(known(rs, "sex")), min(known(rs, "age"), default=None), max(known(rs, "age"), default=None),
                       min(known(rs, "offset"), default=None), max(known(rs, "offset"), default=None), first("survival", "NY"), first("went_icu", "YN")))
    assert near(patients.patient_table(spark, odd_dir).collect(), wanted)


def test_survival_curves(spark, odd_dir):
    cases = defaultdict(list)
    for p, rs in by_patient(odd_dir).items():
        for f in {r["finding"] for r in rs}:
            own = [r for r in rs if r["finding"] == f]
            if days := known(own, "offset"):
                cases[f].append((max(days), "N" in known(own, "survival")))
    wanted = []
    for f, ends in cases.items():
        share = 1.0
        for day in sorted({d for d, _ in ends}):
            risk, deaths = sum(d >= day for d, _ in ends), sum(d == day and died for d, died in ends)
            share *= 1 - deaths / risk
            wanted.append((f, day, risk, deaths, share))
    assert near(patients.survival_curves(spark, odd_dir).collect(), wanted)


def test_survival_worked_by_hand(spark):
    cases = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("a", 2, False), ("a", 3, True), (None, -2, True)], "g string, day int, died boolean")
    assert near(survival_curves(cases, "g").collect(), [("a", 1, 4, 1, 0.75), ("a", 2, 2, 0, 0.75), ("a", 3, 1, 1, 0.0), (None, -2, 1, 1, 0.0)])


def test_case_control_pairs(spark, odd_dir):
    cases, controls = defaultdict(list), defaultdict(list)
    for p, rs in by_patient(odd_dir).items():
        sex, place, ages = only(known(rs, "sex")), only(known(rs, "country")), [a for a in known(rs, "age") if 0 < a < 120]
        if sex and place and ages:
            if "COVID-19" in known(rs, "finding"):
                cases[sex, place].append((p, min(ages)))
            elif known(rs, "finding") & {"Pneumonia", "No Finding"}:
                controls[sex, place].append((p, min(ages)))
    wanted = [(a, b, *s, m, n) for s in cases for a, b, m, n in greedy(cases[s], controls[s], 2)]
    assert wanted and near(patients.case_control_pairs(spark, odd_dir).collect(), wanted)


def greedy(cases, controls, most):
    taken, out = set(), []
    for _, m, n, a, b in sorted((abs(m - n), m, n, a, b) for a, m in cases for b, n in controls if abs(m - n) <= most):
        if a not in taken and b not in taken:
            taken |= {a, b}
            out.append((a, b, m, n))
    return out


def test_matching_in_crowded_ages(spark):
    cases = [(f"c{i}", 30 + i * i % 5) for i in range(40)]
    controls = [(f"k{i}", 28 + i * 7 % 9) for i in range(37)]
    people = spark.createDataFrame([(i, True, a, "x") for i, a in cases] + [(i, False, a, "x") for i, a in controls], "id string, is_case boolean, age int, s string")
    assert near(match_cases(people, ["s"], 2).collect(), [(a, b, "x", m, n) for a, b, m, n in greedy(cases, controls, 2)])


def grouped(links):
    group = {}
    for a, b in links:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    return [(i, min(g), len(g)) for i, g in group.items()]


def test_same_patient_groups(spark, odd_dir):
    blocks = defaultdict(set)
    for p, rs in by_patient(odd_dir).items():
        for r in rs:
            if p != "0" and r["sex"] and r["age"] is not None:
                number = p[:next((i for i, c in enumerate(p) if c not in "0123456789"), len(p))]
                for kind, value in (("page", (r["url"] or "").split("?")[0]), ("number", number)):
                    if value:
                        blocks[r["sex"], kind, value].add((p, r["age"]))
    links = [(a, b) for ids in blocks.values() for a, m in ids for b, n in ids if a < b and abs(m - n) <= 1]
    assert links and near(patients.same_patient_groups(spark, odd_dir).collect(), grouped(links))


def test_long_chains_and_crowded_blocks(spark):
    chain = [(f"p{i:03}", "chain", i) for i in range(150)]
    crowd = [(f"q{i}", "crowd", i % 2) for i in range(500)] + [("alone", "other", 4), ("alone", "other", 5), ("far", "chain", 400), (None, "chain", 3)]
    found = linked_groups(neighbour_links(spark.createDataFrame(chain + crowd, "id string, block string, n int"), "n")).collect()
    assert near(found, [(i, "p000", 150) for i, *_ in chain] + [(f"q{i}", "q0", 500) for i in range(500)])
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_long_chain_of_unordered_ids(spark):
    order = random.Random(4).sample(range(20000), 20000)  # neighbours in the chain have unrelated ids
    links = spark.createDataFrame([(f"p{a:05}", f"p{b:05}") for a, b in zip(order, order[1:])], "a string, b string")
    found = linked_groups(links)
    assert found.where("group_id = 'p00000' and group_size = 20000").count() == found.count() == 20000


def test_location_overlap(spark, odd_dir):
    members = defaultdict(set)
    for r in rows(odd_dir, "xray_metadata"):
        if r["location"] is not None:
            members[r["location"]].add(r["patientid"])
    found = {(r[0], r[1]): (r[2], r[3]) for r in patients.location_overlap(spark, odd_dir).collect()}
    assert set(found) == {(a, b) for a in members for b in members if a < b}
    for (a, b), (shared, either) in found.items():
        exact = len(members[a] | members[b])
        assert 0 <= shared <= either and max(abs(shared - len(members[a] & members[b])), abs(either - exact)) <= 0.05 * exact
