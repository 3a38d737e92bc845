"""Set similarity, hash trees and aligned tokens against brute-force versions of what they compute."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from made_up import prose
from pyspark.sql import functions as F

from folioscope.llm.alignment import align_tokens
from folioscope.llm.frequent import most_frequent
from folioscope.llm.manifest import folded, read_proofs, row_digest, write_manifest
from folioscope.llm.similar import part_keys, similar_documents

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts, percent):
    """Smallest id reachable for each text, by comparing all pairs."""
    sets, group = [shingles(t) for _, t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(texts, group, strict=True):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return Counter((i, len(s), smallest.get(g)) for (i, _), s, g in zip(texts, sets, group, strict=True))


def edited(words, at, step=1):
    """The words with one in five hundred or so changed, at places that differ from copy to copy."""
    return " ".join(f"new{at}" if i % 97 == at * step % 97 else w for i, w in enumerate(words))


def test_similar_documents_equal_all_pairs(texts, docs):
    assert Counter(map(tuple, similar_documents(docs, most_common=20).collect())) == components(texts, 85)


def test_a_large_group_of_near_copies(spark):
    # Copies that differ at two places each, so some pairs are just similar enough and others not.
    words = prose(50, 100).split()
    rows = [(i, edited(words, i % 90) + f" end{i % 7}") for i in range(300)] + [(1000 + i, prose(60 + i, 50)) for i in range(40)]
    rows += [(2000 + i, " ".join(words[: 40 + i])) for i in range(60)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert Counter(map(tuple, found.collect())) == components(rows, 85)


@pytest.mark.parametrize("size", [7, 13, 40, 147, 1000, 5000])
def test_similar_sets_meet_and_a_shared_shingle_is_not_enough(size):
    draw, chance = np.random.default_rng(size), 0
    for _ in range(50):
        # Hashes made up for the test: a set, the same with as many changed or left out as 85 % allows, and another set.
        one, other = draw.integers(0, 1 << 64, (2, size), np.uint64)
        changed = np.append(one[15 * size // 185 :], other[: 15 * size // 185])
        other[0] = one[0]
        keys, *rest = (set(part_keys(np.sort(s), 85).tolist()) for s in (one, changed, one[15 * size // 100 :], other))
        assert keys & rest[0] and keys & rest[1]
        chance += bool(keys & rest[2])
    assert size < 40 or chance <= 5


def test_no_similar_documents(spark, no_docs):
    assert similar_documents(no_docs).count() == 0
    assert similar_documents(spark.createDataFrame([(3, "a b"), (4, None)], "doc_id long, text string")).count() == 2


def tree(nodes):
    """The root, and for each node the steps to it."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for step, at in zip(steps, places, strict=True):
            other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
            step.append(f"{other}*" if at & 1 else f"*{other}")
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], steps


def test_every_proof_leads_to_the_root(spark, scratch):
    sizes = {"x": 5000, "": 3, "é": 129, "b": 64, "z": 1, None: 700}
    rows = [(g, k // 2 if g == "" else k, sha256(f"{g}{k}".encode()).hexdigest()) for g, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "group string, key long, digest string").repartition(5).withColumn("kept", F.col("key") + 1)
    write_manifest(leaves, f"{scratch}/tree")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    made = {g: tree([d for _, d in sorted((k, d) for h, k, d in rows if h == g)]) for g in groups}
    root, above = tree([made[g][0] for g in groups])
    want = {
        (g, k, d, k + 1, made[g][0], root, tuple(step + above[n]))
        for n, g in enumerate(groups) for (k, d), step in zip(sorted((k, d) for h, k, d in rows if h == g), made[g][1], strict=True)
    }
    found = read_proofs(spark, f"{scratch}/tree")
    columns = ["group", "key", "digest", "kept", "subroot", "root", "proof"]
    assert {(*r[:-1], tuple(r[-1])) for r in found.select(columns).collect()} == want
    assert found.filter(folded(F.col("digest"), F.col("proof")) != F.col("root")).isEmpty()
    assert found.filter(folded(F.sha2("digest", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_no_leaves_and_null_values(spark, scratch):
    write_manifest(spark.createDataFrame([], "group string, key long, digest string"), f"{scratch}/none")
    assert read_proofs(spark, f"{scratch}/none").count() == 0
    row = spark.createDataFrame([(5, None, "é")], "a long, b string, c string").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha256("1:5-2:é".encode()).hexdigest()


def aligned(texts):
    """What to expect, by walking through both tokenizers' tokens side by side."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    rows, count = [], Counter()
    for doc_id, text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or b"".join(pieces) != (" " + text).encode():
            rows.append((doc_id, [], [], [], []))
            continue
        assert ByteLevel().decode(a.tokens) == " " + text
        # A byte-level token has a visible character for each of its bytes.
        owner_a = [n for n, t in enumerate(a.tokens) for _ in t]
        owner_b = [n for n, p in enumerate(pieces) for _ in p]
        places = list(dict.fromkeys(zip(owner_a, owner_b, strict=True)))
        groups, start = [], (0, 0)
        for i in range(len(owner_a)):
            if i + 1 == len(owner_a) or (owner_a[i] != owner_a[i + 1] and owner_b[i] != owner_b[i + 1]):
                end = owner_a[i] + 1, owner_b[i] + 1
                groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a.ids, b), start, end, strict=True)))
                start = end
        links = [(a.ids[i], b[j]) for i, j in places]
        count.update(set(links))
        rows.append((doc_id, a.ids, b, groups, links))
    top = Counter()
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    return Counter(
        (i, len(a), len(b), ";".join(g), len(g), len(links), sum(count[x] == top[x[0]] for x in links), sum(count[x] for x in links))
        for i, a, b, g, links in rows
    )


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_aligned_tokens(spark, texts):
    odd = ["a  b   c ", " ", "▁ is a sign", "é ﬁ 日本語 🙂", "\x00\x01 tab\tline\n\n end ", "<s> <0x41> <unk>", "x" * 3000, "don't we'LL 1234567"]
    rows = texts + [(500 + i, t) for i, t in enumerate(odd)]
    found = align_tokens(
        spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row long").repartition(3),
        f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model", most_pairs=40,
    )
    assert Counter(map(tuple, found.collect())) == aligned(rows)


def test_most_frequent_stays_under_its_bound(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1] * 50 + [2, 3] * 10 + [900, 1000, 5000])], "id long, n long")
    assert [most_frequent(counts, "n", most).count() for most in (0, 2, 3, 22, 23, 73, 80)] == [0, 1, 3, 3, 23, 73, 73]
    assert most_frequent(counts.limit(0), "n", 5).count() == 0


def test_each_meeting_of_near_copies_is_kept_once(spark, scratch, monkeypatch):
    monkeypatch.setattr("folioscope.llm.similar.run_folder", lambda *_: scratch)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join([*words, "end"]), " ".join(["start", *words]), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3}
    assert spark.read.parquet(f"{scratch}/met").count() < 20  # the three share over a hundred parts
