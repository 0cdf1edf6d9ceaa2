"""The manifest, the SimHash groups and the filter audit against plain versions, on made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paytally.llm import filter_audit, merkle_manifest, queries, simhash

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, leaf string, print string, mask string"


def made_texts(seed: int) -> list[str | None]:
    """Made-up texts: nulls, empty, short, repeated, marked, capital and very long ones, and near copies."""
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(n))
    texts = [None, "", " \n", "one", "Ünicode\x85and\xa0spaces", "THE SAME", "THE SAME", "a b c d", "same " * 80, words(60) + "\n#" + words(9)]
    texts += [words(draw.randint(1, 200)).replace("a ", "a\n") for _ in range(60)]
    long = words(30_000)
    copies = [texts[20] + f" end{k}" for k in range(8)] + [long, long + " end", None, texts[12], texts[12]]
    return texts + copies


@pytest.fixture(scope="module")
def rows():
    texts = made_texts(3)
    return [(7 * k % 1009, text, [None, "", "é", "b", "b", "b"][k % 6], "x" if k % 4 else None, k, "x", "x", None) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and each one's proof."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, own):
            start = at // 3 * 3
            proof.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 3])))
        nodes, own = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [at // 3 for at in own]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [2, 1], [100, 31, 1, 9, 10, 27, 28], [245]])
def test_every_leaf_leads_to_the_root(spark, sizes):
    """Blocks of three and nine leaves, so that trees of all shapes pass through the exchange."""
    groups = {None if k == 0 else f"g{k}": [digest(f"{k}-{i}") for i in range(size)] for k, size in enumerate(sizes)}
    leaves = spark.createDataFrame([(g, i, leaf, "x") for g, nodes in groups.items() for i, leaf in enumerate(nodes)], "group string, rank int, leaf string, other string")
    trees = {g: tree(nodes) for g, nodes in groups.items()}
    root, tops = tree([trees[g][0] for g in groups])
    want = {(g, i): [tuple(step) for step in proof + top] for (g, (_, proofs)), top in zip(trees.items(), tops) for i, proof in enumerate(proofs)}
    for levels in (1, 2):
        found = merkle_manifest.prove(leaves.repartition(5), levels).withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("proof"))).collect()
        assert {(r.group, r["rank"]): [tuple(step) for step in r.proof] for r in found} == want
        assert all((r.subroot, r.root, r.folded, r.leaf) == (trees[r.group][0], root, root, groups[r.group][r["rank"]]) for r in found)


def test_manifest_of_documents_shows_damaged_copies(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.run_merkle_manifest(spark, str(tmp_path)).collect()}
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    assert len(found) == len(rows) and len({r.root for r in found.values()}) == 1
    for doc_id, text, source, lang, n_chars, *_ in rows:
        assert found[doc_id].leaf == digest(*map(part, (doc_id, source, lang, n_chars, text)))
        damaged = text is not None and "\n" in text and zlib.crc32(str(doc_id).encode()) % 2 == 0
        assert found[doc_id].verified is not damaged


def test_manifest_of_repeated_rows_and_of_none(spark):
    leaf = digest("row")
    twice = spark.createDataFrame([("g", None, leaf), ("g", None, leaf)], "group string, rank int, leaf string")
    assert {r.root for r in merkle_manifest.prove(twice).collect()} == {digest(leaf, leaf)}
    assert merkle_manifest.prove(twice.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + width]), 42) for k in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_simhash_groups(docs, rows, empty):
    prints = [plain_fingerprint(row[1]) for row in rows]
    label = components(prints)
    smallest = defaultdict(lambda: 1 << 60)
    for row, own in zip(rows, label):
        smallest[own] = min(smallest[own], row[0])
    want = {row[0]: (f"{value:016x}", smallest[own]) for row, value, own in zip(rows, prints, label)}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want and len(found) == len(rows)
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_four_bits_apart_share_a_key():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 64, 4000, np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << draw.choice(64, draw.integers(0, 5), False).astype(np.uint64)) for _ in prints])
    keys = [defaultdict(set), defaultdict(set)]
    for held, values in zip(keys, (prints, prints ^ flips)):
        for place, key in zip(*simhash.segment_keys(values)):
            held[int(place)].add(int(key))
    assert all(keys[0][k] & keys[1][k] for k in range(len(prints)))


def test_dense_and_sparse_groups_of_fingerprints(spark):
    """A chain, a dense ball and single fingerprints: every link is found, whatever it passes through."""
    draw = random.Random(8)
    chain = [0x0123456789ABCDEF]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in draw.sample(range(64), 4)))
    ball = [0xF0F0F0F0F0F0F0F0 ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 7))) for _ in range(300)]
    prints = sorted({*chain, *ball, *(draw.getrandbits(64) for _ in range(300))})
    label = components(prints)
    signed = [value - (1 << 64) if value >> 63 else value for value in prints]
    found = dict(simhash.link(spark.createDataFrame([(value,) for value in signed], "print bigint")).collect())
    pairs = {(found.get(value, value), own) for value, own in zip(signed, label)}
    assert len(pairs) == len({own for _, own in pairs}) == len({component for component, _ in pairs})


def failed(text: str | None, copy: bool) -> str:
    text = text or ""
    words = text.encode().split()
    return "".join(
        letter
        for letter, fails in zip(
            "ABCDE",
            (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text), copy),
        )
        if fails
    )


def test_filter_audit_replays_every_order(spark, docs, rows, empty):
    draw = random.Random(2)
    labels = [(row[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for row in rows if draw.random() < 0.6]
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    first: dict[str, int] = {}
    parts = defaultdict(list)
    for doc_id, text, source, *_ in sorted(rows, key=lambda row: row[0]):
        parts[source or ""].append((failed(text, (text or "") in first), *marks.get(doc_id, (False, False))))
        first.setdefault(text or "", doc_id)
    want = {}
    for part, held in parts.items():
        steps, total = {}, Counter()
        for order in permutations("ABCDE"):
            left = held
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                total[letter] += len(gone)
                counts = len(left), len(gone), sum(letter in d[0] for d in held) - len(gone), sum(d[0] == letter for d in held), sum(d[1] for d in gone), sum(d[2] for d in gone)
                steps[part, "".join(order), step] = counts
        want |= {key: (*counts, total[key[1][key[2] - 1]]) for key, counts in steps.items()}
    marked = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit(docs, marked).collect()}
    assert found == want
    assert filter_audit.audit(empty, marked).count() == 0
    assert filter_audit.audit(docs, marked.limit(0)).filter("good_lost + toxic_lost > 0").count() == 0


def test_results_on_odd_tables(spark, data_dir):
    """Every document of the table with nulls and repeated rows gets its row."""
    folder = os.path.join(data_dir, "odd")
    count = queries.table(spark, folder, "documents").count()
    assert queries.run_merkle_manifest(spark, folder).count() == count
    assert queries.run_simhash(spark, folder).count() == count
    assert queries.run_filter_audit(spark, folder).groupBy("part").count().filter("count <> 600").count() == 0
