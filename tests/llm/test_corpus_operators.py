"""Corpus operators against brute-force versions of what they compute."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from made_up import prose
from pyspark.sql import functions as F

from folioscope.llm.archive import read_token_files, write_token_files
from folioscope.llm.components import connected_components
from folioscope.llm.language import UNKNOWN, LanguageIdentifier, identify_languages, language_profiles
from folioscope.llm.leaks import FingerprintIndex, LeakFinder, find_leaks
from folioscope.llm.lines import drop_shared_lines
from folioscope.llm.neighbours import nearest_neighbours
from folioscope.llm.packing import pack
from folioscope.llm.passages import _search_shard, remove_repeated_passages
from folioscope.llm.quality import fit_quality, score_quality
from folioscope.llm.simhash import drop_near_duplicates, near_duplicates
from folioscope.llm.tokens import TextEncoder
from folioscope.llm.warc import BundleReader, parse_records, read_archives, write_archives
from folioscope.llm.words import WordHashes, run_hashes

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def counted(rows):
    return Counter(tuple(r) for r in rows)


def test_lines_of_many_documents_go(docs, texts):
    def form(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[form(line)].add(doc_id)
    want = Counter()
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (form(x) and len(holders[form(x)]) >= 10)]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = drop_shared_lines(docs, min_docs=10)
    assert counted(got.select("row.doc_id", F.coalesce("text", F.lit("")), "n_lines", "n_dropped").collect()) == want
    assert got.select("row.*").columns == docs.columns


def simhash(text):
    words = WORDS.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_linked(docs, texts):
    prints = [simhash(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, p, smallest[g]) for (i, _), p, g in zip(texts, prints, group, strict=True))
    got = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_links_within_distance_are_all_found(spark):
    from folioscope.llm.simhash import near_links

    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 40, dtype=np.int64)
    prints = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(30):
            flips = draw.choice(63, draw.integers(1, 6), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    groups = connected_components(near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")))
    found = {r.node: r.component for r in groups.collect()}
    values = np.array(prints)
    for p in prints:
        for q in values[np.bitwise_count(values ^ p) <= 4].tolist():
            assert q == p or found[p] == found[q]
    assert len(set(found.values())) >= 40


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7000, 7000), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == len({found[1000 + i] for i in range(50)}) == 1
    assert len(set(found.values())) == 3


@pytest.mark.parametrize("heavy", [0, 3, 2000])
def test_repeated_passages_go(docs, texts, heavy):
    first = {}
    for doc_id, text in sorted((x for x in texts if x[0] is not None), key=lambda x: x[0]):
        words = WORDS.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    want = Counter()
    for doc_id, text in texts:
        words = WORDS.findall(text or "")
        gone = {j for i in range(len(words) - 49) if doc_id is not None and first[tuple(words[i : i + 50])] < doc_id for j in range(i, i + 50)}
        want[doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert counted(remove_repeated_passages(docs, heavy=heavy).collect()) == want


def test_passages_of_one_key_are_searched_in_blocks():
    phrase, shared, window = prose(900, 12), prose(901, 70).split(), 50
    texts = [f"{prose(902 + i, 45)} {phrase} {prose(2000 + i, 45)}" if i % 3 else " ".join(shared[i % 7 : 60 + i % 11]) for i in range(300)]
    first, want = {}, set()
    for doc, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc) < doc:
                want |= {(doc, j) for j in range(i, i + window)}
    names, got, held, known = ["key", "doc_id", "h1", "h2", "begin", "words"], set(), [], 0
    for at in range(0, len(texts), 40):
        docs = list(range(at, min(at + 40, len(texts))))
        numbers = [pa.array(x, pa.int64()) for x in ([7] * len(docs), docs, docs, docs, [0] * len(docs))]
        held.append(pa.RecordBatch.from_arrays([*numbers, pa.array([texts[d] for d in docs])], names))
        found, firsts = _search_shard(held, known, window)
        got |= {(r["doc_id"], j) for b in found for r in b.to_pylist() for j in range(r["begin"], r["end"])}
        held, known = firsts.to_batches(), len(firsts)
        assert sum(d % 3 == 0 for d in firsts.column(1).to_pylist()) <= 77
    assert got == want


def test_a_long_repetitive_text_shares_keys_with_many_others(spark):
    # Made-up texts around the letter whose runs have the smallest hash, which therefore is the key of all.
    same = min("abcdefghijklmnopqrstuvwxyz", key=lambda c: run_hashes(WordHashes().of([c.encode()] * 10), 10)[0])
    rows = [(1, f"{same} " * 5_000_000), (2, f"{same} " * 60 + "end"), (3, f"{same} " * 49 + "end")]
    rows += [(10 + i, f"{prose(2 * i, 20)} {f'{same} ' * 10}{prose(2 * i + 1, 20)}") for i in range(4000)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert counted(got.filter("n_removed > 0").collect()) == Counter([(2, 61, 60, "end"), (3, 50, 50, "")])


def test_benchmark_passages_are_found(spark, docs):
    item = prose(50, 40)
    words = item.split()
    changed = " ".join([*words[:3], "other", *words[4:]])
    rows = [(1, f"{prose(51, 100)} {item.upper()}! {prose(52, 80)}"), (2, f"{prose(53, 30)} {changed}"), (3, prose(54, 500)), (4, None), (5, item)]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, block_items=1)
    got = {r.row.doc_id: [(x.item_id, x.start) for x in r.leaks] for r in found.collect()}
    assert got == {1: [(7, 100)], 2: [(7, 30)], 3: [], 4: [], 5: [(7, 0)]}
    assert find_leaks(docs, benchmark.limit(0)).filter("size(leaks) > 0").isEmpty()


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_leaks_equal_a_comparison_of_every_window():
    items = [(i, prose(700 + i, n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 20, 20, 20, 45, 300])]
    items += [(7, " ".join(items[7][1].split()[1:])), (20, ""), (21, items[8][1])]
    texts = ["", "one", items[3][1], items[11][1][: len(items[11][1]) * 9 // 10]]
    for seed in range(12):
        draw, words = np.random.default_rng(seed), prose(800 + seed, 60).split()
        for _, item in items:
            copy = item.split()
            if len(copy) > 15 and seed % 3:
                copy[int(draw.integers(len(copy)))] = "other"
            words += copy + prose(int(draw.integers(1 << 30)), 5).split()
        texts.append(" ".join(words * (1 + seed % 2)))
    finder = LeakFinder([(i, t.encode()) for i, t in items])
    finder._STEP = 100
    for text in texts:
        words, best = text.split(), {}
        for item_id, item in items:
            item = item.split()
            whole = min(len(item), len(words)) if len(item) >= 5 else len(item)
            for start in range(len(words) - whole + 1 if item and words else 0):
                one, two = shingles(words[start : start + whole]), shingles(item)
                score = (one & two).total() / (one | two).total()
                if score >= 0.8:
                    best[item_id] = max(best.get(item_id, (0, 0)), (score, -start))
        assert [(x["item_id"], x["similarity"], x["start"]) for x in finder.find(text.encode())] == [(i, s, -b) for i, (s, b) in sorted(best.items())]


def test_fingerprints_within_the_radius_are_all_found():
    draw = np.random.default_rng(9)
    known = draw.integers(0, 2**64, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in draw.choice(64, n % 30, replace=False)) for n in range(300)]
    asked = known ^ np.array(flips, np.uint64)
    for most in (3, 12, 20):
        want = np.argwhere(np.bitwise_count(asked[:, None] ^ known) <= most).tolist()
        assert [list(x) for x in FingerprintIndex(known, most).near(asked)] == want


def test_each_block_of_a_benchmark_is_a_pass_of_its_own(spark):
    items = [(i, prose(600 + i, 30)) for i in range(6)]
    twice = items[0][1].split()
    items += [(0, " ".join([*twice[:3], "other", *twice[4:]]))]
    text = " ".join(t for _, t in items[:6])
    docs = spark.createDataFrame([(1, text), (1, text), (None, items[3][1]), (2, None)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_items=2)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    every = tuple((i, 30 * i, 1.0) for i in range(6))
    got = Counter((r.row.doc_id, tuple(map(tuple, r.leaks))) for r in found.collect())
    assert got == Counter({(1, every): 2, (None, ((3, 0, 1.0),)): 1, (2, ()): 1})


def test_languages_are_told_apart_and_unclear_texts_rejected(spark, docs):
    # Made-up languages: each has its own syllables.
    def text(lang, seed):
        return prose(seed, 60) if lang == "aa" else prose(seed, 60).translate(str.maketrans("aeiou", "xqywz"))

    known = spark.createDataFrame([(i, text(k, i), k) for i in range(40) for k in ("aa", "bb")] + [(90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string")
    profiles = language_profiles(known)
    assert {k: v[:700] for k, v in profiles.items()} == language_profiles(known, size=700)
    new = spark.createDataFrame([(i, text(k, 500 + i), k) for i in range(20) for k in ("aa", "bb")], "doc_id long, text string, lang string")
    assert identify_languages(new, profiles).filter("lang_pred = row.lang and not rejected").count() == 40
    # Made-up short texts, half in each language: a lead of one or two bytes is too little.
    mixed = [f"{text('aa', i)[:20]} {text('bb', i)[:20]}" for i in range(600, 900)]
    one, two = LanguageIdentifier(profiles)._compressors
    narrow = {t for t in mixed if 0 < abs(len(one.compress(t.encode())) - len(two.compress(t.encode()))) < 3}
    found = identify_languages(spark.createDataFrame([(t,) for t in mixed], "text string"), profiles).filter("rejected").collect()
    assert narrow and narrow <= {r.row.text for r in found}
    odd = {r.row.doc_id: r for r in identify_languages(docs, profiles).collect()}
    assert {odd[i].lang_pred for i in (4, 5, 6)} == {UNKNOWN} and odd[4].rejected
    assert identify_languages(docs, {}).filter("lang_pred <> 'und'").isEmpty()


def test_quality_is_learned(spark, docs, no_docs):
    good = [(i, prose(i, 50 + i), 1) for i in range(60)]
    bad = [(100 + i, (prose(i, 30 + i).upper() + " ").replace(" ", "$$ ") * 2, 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    model = fit_quality(table.select("doc_id", "text"), table.filter("doc_id % 3 > 0").select("doc_id", "label"))
    held = score_quality(table, model).join(table, "doc_id").filter("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in held) >= 0.95 * len(held)
    assert score_quality(docs, model).filter("score is null or score not between 0 and 1").isEmpty()
    untaught = fit_quality(no_docs, table.select("doc_id", "label"))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}


def brute_nearest(rows, query, k):
    vector = dict(rows)[query]
    far = sorted((float(np.sqrt(((np.array(v, float) - vector) ** 2).sum())), i) for i, v in rows if i != query)
    return [i for _, i in far[:k]]


def test_neighbours_are_found(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(3000)]
    rows += [(i, rows[50][1]) for i in range(3000, 3100)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = [len(set(found[q]) & set(brute_nearest(rows, q, 10))) for q in range(0, 3100, 50)]
    assert sum(hits) >= 0.9 * 10 * len(hits)
    assert found[50] == [*range(3000, 3010)]
    few = table.filter("vec_id < 4 or vec_id > 4999")
    assert nearest_neighbours(few, few, k=10).filter("query_id < 4").count() == 12
    assert nearest_neighbours(table.limit(0), table.limit(0)).isEmpty()


def test_archives_are_read_back(spark, tmp_path):
    long, html = "é" * 3_000_000, "<p>" + "x" * 200
    rows = [(3, "http://a/b c\r\nd", html), (1, None, html), (9, "u", html), (None, "u", html), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", long), (7, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a", frame_bytes=500)
    got = read_archives(spark, f"{tmp_path}/a").collect()
    target = {3: 1, 9: 1, None: 1}
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got) == Counter(
        (i, "revisit" if i in target else "response", target.get(i), len((h or "").encode())) for i, _, h in rows
    )
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.payload is not None} == {1: html, 4: "short", 5: "short", 6: "", 7: long}
    for path in tmp_path.glob("a/part-*"):
        reader = BundleReader(path.read_bytes())
        for name in reader.index():
            ((fields, _),) = parse_records(reader.record(name))
            assert fields["warc-record-id"] == f"<{name}>"
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    from tokenizers import Tokenizer

    plain, fast = Tokenizer.from_file(f"{TOKENIZERS}/{name}"), TextEncoder(f"{TOKENIZERS}/{name}")
    sweep = [f"a{chr(c)}b {chr(c)}{chr(c)}1 {chr(c)} " for c in range(32, 0x2070)]
    for text in [*sweep, *(t or "" for _, t in texts), "a  b \xa0 c \n\n d", "trail  \n", "x½ 3² __a_b don't 'll", "ΣΑΣ à́ ﬁ 日本語"]:
        assert fast.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_together_equal_single_ones(texts, name, monkeypatch):
    monkeypatch.setattr(TextEncoder, "_BYTES", 5000)
    encoder = TextEncoder(f"{TOKENIZERS}/{name}")
    rows = [t for _, t in texts] + ["The the,THE 'still it's\xa0don't''s", "42nd\tÉTÉ\r\n", "\u0130!'s '.'\u0130 ''x,'t", "e\u0301t\u00e9"]
    together = list(encoder.encode_all(pa.array(rows, pa.string())))
    assert [ids.tolist() for ids in together] == [encoder._tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows]
    assert not list(encoder.encode_all(pa.array([], pa.string())))


def test_common_words_stay_known_when_many_new_ones_come(monkeypatch):
    monkeypatch.setattr(TextEncoder, "_MAX_WORDS", 40)
    learned, learn = [], TextEncoder._learn
    monkeypatch.setattr(TextEncoder, "_learn", lambda self, word: learned.append(word) or learn(self, word))
    encoder = TextEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    for i in range(100):
        encoder.encode("common " + "".join(chr(97 + int(d)) for d in str(i)))
    assert learned.count("common") == 1


def test_packed_pieces_join_to_the_documents(docs, no_docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    encoder = TextEncoder(path)
    rows = pack(docs, path, length=128).orderBy("sequence_id", "offset").collect()
    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    assert [r.sequence_id * 128 + r.offset for r in rows] == (np.cumsum([r.length for r in rows]) - [r.length for r in rows]).tolist()
    found, held = Counter(), []
    for r in rows:
        assert r.start == sum(map(len, held))
        held.append(np.frombuffer(r.ids, "<u4"))
        if r.start + r.length == r.doc_tokens:
            found[r.doc_id, np.concatenate(held).tobytes()] += 1
            held = []
    assert found == Counter((i, np.append(encoder.encode(t), 1).astype("<u4").tobytes()) for i, t in texts)
    assert len(stream) == sum(len(encoder.encode(t)) + 1 for _, t in texts)
    assert pack(no_docs, path).isEmpty()


def test_token_files_are_read_back_in_order(spark, docs, no_docs, texts, tmp_path):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encoder = TextEncoder(path)
    write_token_files(docs, f"{tmp_path}/t", path, file_ids=2000)
    rows = read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == (np.cumsum([r.n_tokens for r in rows]) - [r.n_tokens for r in rows]).tolist()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((i, np.append(encoder.encode(t), 1).astype("<u4").tobytes()) for i, t in texts)
    write_token_files(no_docs, f"{tmp_path}/none", path)
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_empty_tables_give_empty_results(no_docs):
    for result in (
        drop_shared_lines(no_docs), near_duplicates(no_docs), drop_near_duplicates(no_docs), remove_repeated_passages(no_docs),
        identify_languages(no_docs, language_profiles(no_docs)),
    ):
        assert result.isEmpty()
