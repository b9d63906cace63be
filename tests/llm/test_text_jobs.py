"""The text operators against brute-force versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowcast.llm import language_model, workspace
from flowcast.llm.components import connected_components
from flowcast.llm.contamination import covered_words, passage_matches
from flowcast.llm.language_model import score_texts
from flowcast.llm.main_text import extract_main_text, main_text
from flowcast.llm.near_duplicates import near_duplicates
from flowcast.llm.packing import pack_documents, packed_sequences, plan_packing
from flowcast.llm.quality import quality_rules
from flowcast.llm.repeated_lines import remove_repeated_lines
from flowcast.llm.repeated_passages import remove_repeated_passages
from flowcast.llm.revisits import canonical_url, resolve_revisits
from flowcast.llm.toxicity import toxicity_scores
from flowcast.llm.workspace import Workspace, text_groups

SCHEMA = "doc_id long, text string, row string, words string, source string"


def texts() -> list[tuple[int, str | None]]:
    """Invented prose with exact and near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(k, "\n".join(prose(draw.randint(3, 30)) for _ in range(draw.randint(1, 9)))) for k in range(40)]
    shared = prose(60)
    for k in range(40, 60):
        own = rows[k % 7][1].split(" ")
        own[draw.randrange(len(own))] = "CHANGED"
        rows.append((k, " ".join(own)))
    rows += [(60 + k, prose(20) + "\n" + shared + "\n" + prose(9)) for k in range(5)] + [(70 + k, rows[3][1]) for k in range(9)]
    return [*rows, (90, None), (91, ""), (92, " \n\t"), (93, "one"), (94, "one"), (95, "a b"), (96, "x " * 3000), (97, "é" * 400)]


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", f"host{i % 2}") for i, t in rows], SCHEMA).repartition(3)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in rows:
        words = spaced(lowered(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=4).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_repeated_and_null_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, False), (0, 1, False), (1, 1, True), (1, 1, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id u", "id + 1 v").unionByName(spark.sql("select 500L u, 400L v"))
    found = {r.node: r.component for r in connected_components(edges, Workspace(spark, "test"), "chain").collect()}
    assert found == {k: 0 for k in range(201)} | {400: 400, 500: 400}


def test_repeated_passages(docs, rows):
    size, first = 50, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for k in range(len(data[i]) - size + 1):
            first.setdefault(data[i][k : k + size], i)
    expected = {}
    for i, text in data.items():
        gone = {p for k in range(len(text) - size + 1) if first[text[k : k + size]] < i for p in range(k, k + size)}
        spans = sum(p - 1 not in gone for p in gone)
        expected[i] = (len(text), bytes(b for p, b in enumerate(text) if p not in gone), spans)
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeated_passages(docs).collect()}
    assert found == expected


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = spaced(text)
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {p for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        own = found[i]
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (own.n_dup_lines, own.base_failed) == (len(lines) - len(set(lines)), failed)
        assert not (failed and own.kept)


def test_lines_that_a_host_repeats_are_removed(spark):
    body = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]
    rows = [(i, f"{body[i]}\nShared notice of the host" if i < 30 else body[i], "h") for i in range(40)] + [(99, "Shared notice of the host\n" + "Shared notice of the host " * 12, "h")]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.5).collect()}
    assert all(found[i].clean_text == body[i] and found[i].kept for i in range(40))


def test_lines_with_the_same_neighbours_in_each_document_are_removed(spark):
    body = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    rows = [(i, f"First notice\nSecond notice\n{body[i]}" if i < 12 else body[i], "h") for i in range(40)] + [(100 + k, f"{body[50]}\nA line of copies", "h") for k in range(30)]
    found = {r.doc_id: r.clean_text for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.25).collect()}
    assert all(found[i] == body[i] for i in range(40)) and all(found[100 + k] == f"{body[50]}\nA line of copies" for k in range(30))


def test_repeated_lines(docs, rows):
    lines = {i: [x for x in (t or "").split("\n") if spaced(x)] for i, t in rows}
    runs = lambda own: ((k, tuple(own[k : k + n])) for n in (1, 2, 3) for k in range(len(own) - n + 1) if n == 3 or len(spaced(" ".join(own[k : k + n]))) > 50)
    first = {}
    for i in sorted(lines):
        for k, run in runs(lines[i]):
            first.setdefault(run, (i, k))
    expected = {}
    for i, own in lines.items():
        gone = set()
        for k, run in runs(own):
            at = first[run]
            if at < (i, k) and (at[0] != i or at[1] + len(run) <= k):
                gone |= set(range(k, k + len(run)))
        expected[i] = (len(own), len(gone))
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in remove_repeated_lines(docs).collect()} == expected


def test_long_passages_on_one_or_two_lines_are_removed(spark):
    long, half, short = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 51), ("b", 26), ("c", 50)))
    texts = [f"{long}\n{half}\n{half} more\n{short}", long, f"own\n{half}\n{half} more", short, half, f"{half} more\n{half}"]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.clean_text for r in found} == dict(enumerate(texts)) | {1: "", 2: "own"}


def test_blank_lines_outside_removed_runs_stay(spark):
    run = "one\n\ntwo\n \nthree"
    texts = [run, f"\n\nfirst\n\n{run}\n\nlast\n\n", f"{run}\n", "a\n\nb\n"]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.clean_text for r in found} == {0: run, 1: "\n\nfirst\n\nlast\n\n", 2: "", 3: texts[3]}


def test_many_removed_lines_take_no_longer_each(spark):
    text = "\n".join(f"line {k}" for k in range(60_000))
    found = remove_repeated_lines(spark.createDataFrame([(1, text), (2, f"{text}\nend")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.clean_text) for r in found} == {1: (0, text), 2: (60_000, "end")}


def test_repeated_words_of_a_long_text(spark):
    text = " ".join(map(str, range(300_000)))
    found = quality_rules(spark.createDataFrame([(1, text, "h"), (2, f"{text} 5 6 7", "h")], "doc_id long, text string, source string"))
    assert {tuple(r) for r in found.select("doc_id", "n_words", "n_repeat_words").collect()} == {(1, 300_000, 0), (2, 300_003, 6)}


def test_passages_with_capital_letters_outside_ascii(spark):
    docs = spark.createDataFrame([(1, "aa bb ΟΔΟΣ.ΑΒ cc")], "doc_id long, text string")
    found = passage_matches(docs, spark.createDataFrame([(7, "bb ΟΔΟΣ")], "item_id long, text string"))
    assert found.select(covered_words(F.col("matches"))).first()[0] == 2


def test_passage_matches(spark, docs, rows):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    items = [(1, " ".join(words(rows[5][1])[2:16])), (2, "one"), (3, None), (4, "never seen before"), (None, "a b"), (5, rows[62][1][40:160])]
    windows = {}
    for i, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[k : k + 10]), set()).update([] if i is None else [str(i)])
    expected = {}
    for i, text in rows:
        own, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit, ids = hit | set(range(k, k + size)), ids | windows[tuple(own[k : k + size])]
        expected[i] = (len(own), len(hit), ids)
    found = passage_matches(docs, spark.createDataFrame(items, "item_id long, text string")).withColumn("hit", covered_words(F.col("matches")))
    assert {r.doc_id: (r.n_words, r.hit, {x for m in r.matches for x in m["items"]}) for r in found.collect()} == expected


def test_words_near_each_other_match_with_slack(spark):
    docs = spark.createDataFrame([(1, "so the red and green fox ran"), (2, "red green"), (3, "green then a red thing")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red green fox")], "item_id long, text string")
    assert {r.doc_id: [m.exact for m in r.matches] for r in passage_matches(docs, items).collect()} == {1: [], 2: [], 3: []}
    assert {r.doc_id for r in passage_matches(docs, items, slack=1).collect() if r.matches} == {1}


def test_language_model(docs, rows):
    learned = [i for i, _ in rows if i % 5 != 1]
    tokens = {i: [*spaced(lowered(t)), None] for i, t in rows}
    counts = Counter(x for i in learned for x in tokens[i])
    mass = counts.total() + 0.5 * (len(counts) + 1)
    for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(x in counts for x in own), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 0.5) / mass) for x in own), rel_tol=1e-9)
        assert r.score < 0 and r.held_out == (r.doc_id % 5 == 1)


@pytest.mark.parametrize("frequent, common", [(2**-20, 2**-24), (0.002, 2**-24), (0.002, 0.001), (2.0, 2.0)])
def test_language_model_keeps_all_pairs_at_any_size(monkeypatch, docs, rows, frequent, common):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "COMMON", common)
    tokens = {i: [*spaced(lowered(t)), None] for i, t in rows}
    learned = [x for i, x in tokens.items() if i % 5 != 1]
    counts, pairs = Counter(x for own in learned for x in own), Counter(p for own in learned for p in zip(own, own[1:]))
    mass, held = counts.total() + 0.5 * (len(counts) + 1), Counter()
    power = {p: 2 ** (n.bit_length() - 1) for p, n in pairs.items()}
    for (first, _), n in power.items():
        held[first] += n - 0.75

    def log_p(first, second):
        n, seen = counts[first], power.get((first, second), 0)
        single = (counts[second] + 0.5) / mass
        return math.log10((0.5 * (seen - 0.75) / n if seen else 0) + (0.5 + 0.5 * (1 - held[first] / n) if n else 1) * single)

    near = []
    for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect():
        own = tokens[r.doc_id]
        expected = math.log10((counts[own[0]] + 0.5) / mass) + sum(map(log_p, own, own[1:]))
        near.append(abs(r.score / expected - 1))
    # The filter reads a few counts in a thousand too high, so about a third of these texts, of 100 words or so, are off by one word.
    assert len(near) == len(rows) and sorted(near)[len(rows) // 2] < 1e-9 and max(near) < 0.05


def test_questions_about_frequent_words_are_short():
    texts = pa.array(["one two two one", "two one"])
    words, counts = np.unique(np.concatenate([tokens for _, tokens, _ in language_model._tokens(texts)]), return_counts=True)
    no_pairs = language_model.PairFilter({}, 1)
    model = SimpleNamespace(value=(words, counts, np.ones(len(words)), no_pairs, counts.sum()))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([1, 2]), pa.array([True, True]), texts], ["id", "row", "learn", "text"])
    parts = pa.Table.from_batches(language_model._score(model, 1, 2)([batch])).to_pylist()
    asked = b"".join(part["keys"] for part in parts if part["kind"] >= 2)
    assert len(asked) == 5 * 6
    pairs = language_model._unpacked(np.frombuffer(asked, np.uint8), words)
    expected = [pair for _, tokens, starts in language_model._tokens(texts) for a, b in zip(starts, starts[1:]) for pair in zip(tokens[a:b], tokens[a + 1 : b])]
    assert sorted(map(tuple, pairs.tolist())) == sorted((int(a), int(b)) for a, b in expected)


def test_language_model_scores_repeated_rows_alike(spark):
    docs = spark.createDataFrame([(1, "a b c a b"), (2, "x y a"), (2, "x y a")], "doc_id long, text string")
    once, twice = (score_texts(d, F.col("doc_id") == 1).where("doc_id = 2").collect() for d in (docs.distinct(), docs))
    assert twice == once * 2


def test_results_do_not_depend_on_the_number_of_groups(monkeypatch, docs):
    cut = lambda: sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    scores = lambda: sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect())
    few = cut(), scores()
    monkeypatch.setattr(workspace, "GROUP_BYTES", 1000)
    assert text_groups(docs, "text") > 20 and (cut(), scores()) == few


def test_packing(spark, docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizers = pytest.importorskip("tokenizers")
    encode = tokenizers.Tokenizer.from_file(ranks.replace(".tiktoken", ".json")).encode
    places = pack_documents(docs, ranks, capacity=128).cache()
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, places, ranks, capacity=128).collect()}
    back = {i: {} for i in ids}
    for r in places.collect():
        back[r.doc_id][r.start] = sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert {i: [x for start in sorted(p) for x in p[start]] for i, p in back.items()} == ids
    assert max(map(len, sequences.values())) <= 128 and sum(map(len, sequences.values())) == sum(map(len, ids.values()))
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 128 + 2


def test_packing_plan_fills_each_sequence_once():
    draw = random.Random(1)
    counts = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(60)}
    filled, placed = Counter(), Counter()
    for length, rank, n, first, offset in sorted(plan_packing(counts, 100), key=lambda x: x[4]):
        assert rank == placed[length] or rank >= 0
        placed[length] += n
        for sequence in range(first, first + n):
            assert filled[sequence] == offset
            filled[sequence] += length
    assert placed == counts and max(filled.values()) <= 100


def test_toxicity_finds_marked_words(spark):
    # Made-up words stand for insults.
    draw = random.Random(2)
    plain = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(40))
    rows = [(i, plain() + (" grobble snarkel" if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels, F.col("doc_id") % 3 != 2).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in found) and len(found) == len(rows)
    assert all(e % 3 != 2 for r in found for e in r.evidence)


def test_main_text(spark):
    menu = '<nav><a href="/">Home</a></nav><aside>More news, every day, for all.</aside><div id="cookie-notice">We use cookies, as all do.</div>'
    page = f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{menu}<article><h1>Head</h1><p>One <b>t</b>wo &amp; three,<br>four.<p>Five\n six.</article><div class='comments'><p>First!</p></div><footer>End.</footer></body>"
    assert main_text(page) == "Head One two & three, four. Five six."
    plain = f"<body>{menu}<div><div><h2>Head</h2><p>A long sentence, with some marks, goes on.</p><p>And so does this one, for a while.</p></div></div><footer>End.</footer>"
    assert main_text(plain) == "Head A long sentence, with some marks, goes on. And so does this one, for a while."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>Menu</nav>")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [main_text(page), "", "", ""]


def test_captions_and_formulas_belong_to_the_article():
    parts = "<figure><img src='x'><figcaption>A view, by day.</figcaption></figure><math><mi>x</mi></math><section class='legal'><p>Law, as it stands.</p></section>"
    assert main_text(f"<article><p>One, two, three, four.</p>{parts}</article>") == "One, two, three, four. A view, by day. x Law, as it stands."


@pytest.mark.parametrize("part", ['<a href="x" ', "<p x='", '<div class="a">t, ', "<", "<div>", "</p>", "<!-", "<td>x"])
def test_broken_pages_take_time_in_proportion(part):
    started = time.process_time()
    main_text(part * (500_000 // len(part)))
    assert time.process_time() - started < 5


def test_revisits(spark):
    rows = [
        (1, "http://www.a.org/x/?utm_source=f", 10, "response", 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "d1"}, "old"),
        (2, "https://a.org/x#top", 20, "revisit", 304, {"etag": 'W/"1"', "Date": "d2", "Content-Type": "none"}, None),
        (3, "https://A.org:443/x", 30, "response", 200, {"ETag": '"2"'}, "new"),
        (4, "https://a.org/x", 40, "revisit", 304, {"ETag": '"2"'}, None),
        (5, "https://a.org/x", 41, "revisit", 304, {"ETag": '"1"'}, None),
        (6, "https://b.org/", 5, "revisit", 304, {"ETag": '"1"'}, None),
        (7, None, None, None, None, None, None),
    ]
    schema = "record_id long, url string, at long, kind string, status int, headers map<string,string>, body string"
    records = spark.createDataFrame(rows, schema).withColumn("captured_at", F.timestamp_seconds("at"))
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.source_id, r.body) for i, r in found.items()} == {
        1: ("full", 1, "old"), 2: ("resolved", 1, "old"), 3: ("full", 3, "new"), 4: ("resolved", 3, "new"),
        5: ("changed", None, None), 6: ("missing", None, None), 7: ("other", None, None),
    }
    assert found[2].headers == {"etag": 'W/"1"', "date": "d2", "content-type": "text/html"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.a.org:80/P?b=1&gclid=3"))).first()[0] == "a.org/P?b=1"


def test_empty_tables(spark, docs):
    none, ranks = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates(none), remove_repeated_passages(none), quality_rules(none), remove_repeated_lines(none), passage_matches(none, items),
        score_texts(none, F.lit(True)), toxicity_scores(none, labels, F.lit(True)), pack_documents(none, ranks),
    ):
        assert result.collect() == []
    assert all(r.matches == [] for r in passage_matches(docs, items).collect())
    assert all(r.score == 0 for r in toxicity_scores(docs, labels, F.lit(True)).collect())


def test_digest_of_kept_text(spark):
    passage = "this passage is longer than fifty bytes, as it has to be."
    docs = spark.createDataFrame([(1, passage), (2, "é " + passage + "!")], "doc_id long, text string")
    kept = remove_repeated_passages(docs).select("doc_id", F.sha2("kept", 256).alias("digest")).collect()
    assert {r.doc_id: r.digest for r in kept} == {1: hashlib.sha256(passage.encode()).hexdigest(), 2: hashlib.sha256("é !".encode()).hexdigest()}
