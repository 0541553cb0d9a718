import xxhash

from cohortkit.llm.components import connected_components
from cohortkit.llm.simhash import fingerprint, simhash_groups


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(prints):
    root = {i: i for i, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    return root


BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [None, "", " \t\n", "one", "one two", "One  TWO", "a b c", "É b c", "é b c", "x y z", BASE, BASE, BASE.upper(),
         BASE.replace("word7 ", "other "), BASE.replace("word90", "w"), BASE + " tail", BASE * 30, "~ " * 4000]


def test_fingerprint_counts_every_bit():
    for text in TEXTS:
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert found == plain_groups([(i, plain_fingerprint(t)) for i, t, _ in rows])


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(2, "same text"), (2, "same text"), (None, "same text"), (None, "alone here now")], schema)
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(docs).collect())
    assert found == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "None")]
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_chain_a_star_and_null_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
