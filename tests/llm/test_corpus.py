"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendlens.llm import (bpe, chat, decontamination, html_text, language, near_duplicates, passages, personal_data,
                           repeated_bytes, vector_search)

WORDS = "alpha beta gamma delta the of and to river stone light a-b x,y é 😀".split()


def made_texts(seed: int = 0) -> list[tuple[int, str | None]]:
    """Made-up documents: random words, shared passages, copies, near copies, nulls and odd ones."""
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared = words(130)
    rows = [(i, words(rng.randrange(5, 200))) for i in range(30)]
    rows += [(100 + i, words(20) + "\n" + shared[rng.randrange(100):] + "  " + words(20)) for i in range(12)]
    near = words(150).split()
    for i in range(8):
        edited = list(near)
        edited[rng.randrange(150)] = "edited"
        rows.append((200 + i, " ".join(edited)))
    return rows + [(300, rows[0][1]), (0, rows[0][1]), (301, None), (302, ""), (303, " \n "), (304, "one"),
                   (305, "ONE"), (306, "z" * 900), (307, "same " * 300)]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages(spark, texts):
    size, first = passages.WINDOW, {}
    for doc, text in texts:
        own = words_of(text)
        for i in range(len(own) - size + 1):
            key = tuple(own[i:i + size])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, text in texts:
        own, gone = words_of(text), set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < doc:
                gone.update(range(i, i + size))
        expected.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    found = [tuple(r) for r in passages.without_repeated_passages(frame(spark, texts)).collect()]
    assert Counter(found) == Counter(expected)
    assert any(r[2] for r in expected)


def test_cover_has_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_repeated_bytes(spark, texts):
    size = repeated_bytes.LENGTH
    raw = [(doc, (text or "").encode()) for doc, text in texts]
    seen = Counter(t[i:i + size] for _, t in raw for i in range(len(t) - size + 1))
    expected = []
    for doc, text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        expected.append((doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                         bytes(c for c, g in zip(text, gone) if not g)))
    found = [(*r[:4], bytes(r[4])) for r in repeated_bytes.without_repeated_bytes(frame(spark, texts)).collect()]
    assert Counter(found) == Counter(expected)


@pytest.mark.parametrize("unit", ["-", "- ", "=-+"])
def test_rulers_send_few_suffixes(spark, unit):
    """However long a repeated pattern runs on, a block sends its few distinct suffixes once, and all of it goes."""
    sizes = []
    for length in (3_000, 300_000):
        table = pa.table({"block": [0], "doc_id": [1], "text": [unit * length]})
        anchors = repeated_bytes.repeated_anchors(repeated_bytes.ask_anchors(table, 4))
        sizes.append(repeated_bytes.ask_suffixes(table, anchors, 4).nbytes)
    assert sizes[0] == sizes[1] < 5_000
    rulers = frame(spark, [(i, f"{i} begins " + unit * 700 + f" ends {i}") for i in range(40)])
    kept = repeated_bytes.without_repeated_bytes(rulers).collect()
    assert all(unit.encode() * 3 not in bytes(r.kept) and r.n_spans == 1 for r in kept)


def test_merge_equals_sorting():
    rng = random.Random(3)
    lists = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(1, 30))) for _ in range(7)]
    runs = []
    for own in lists:
        shared, rest = repeated_bytes.front_code(own)
        runs.append(repeated_bytes.Run(shared.tolist(), [len(s) for s in own], rest))
    merged = list(repeated_bytes.merge(runs))
    assert [s for _, _, s, _ in merged] == sorted(s for own in lists for s in own)
    for (_, _, before, _), (_, _, after, shared) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([before, after]))


def test_near_duplicates(spark, texts):
    sets = []
    for _, text in texts:
        own = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = defaultdict(lambda: 1 << 60)
    for (doc, _), x in zip(texts, label):
        smallest[x] = min(smallest[x], doc)
    expected = Counter((doc, len(s), smallest[x], doc == smallest[x]) for (doc, _), s, x in zip(texts, sets, label))
    assert Counter(tuple(r) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()) == expected


def test_large_groups_are_compared_in_chunks(spark, texts, monkeypatch):
    whole = Counter(near_duplicates.near_duplicates(frame(spark, texts)).collect())
    monkeypatch.setattr(near_duplicates, "CHUNK_CLASSES", 2)
    assert Counter(near_duplicates.near_duplicates(frame(spark, texts)).collect()) == whole


def test_chat_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> </s>"), (1, 2, None, None),
             (2, 0, "sys\ntem\\n", "[/INST"), (2, 1, "assistant", ""), (None, 0, "user", "é😀")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in made.collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert chat.parse(found[conv]["text"]) == own
        raw = found[conv]["text"].encode()
        masked = [chat.unescape(raw[s["start"]:s["end"]].decode()) for s in found[conv]["loss"]]
        assert masked == [text for role, text in own if role == "assistant"]


def test_bpe_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    plain = Tokenizer.from_file(path)
    odd = [(400, "a \n b<|endoftext|> c　 d"), (401, "it's  two\n\nlines ")]
    for row in bpe.decode(bpe.encode(frame(spark, texts + odd), path), path).collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == (row["text"] or "")


def test_ids_and_decoded_text_share_a_worker(spark, texts):
    docs, path = frame(spark, texts), bpe.default_tokenizer()
    both = bpe.encode_and_decode(docs, path)
    assert both.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(both.collect()) == sorted(bpe.decode(bpe.encode(docs, path), path).collect())
    for plan in (both, corpus_pipeline.to_tokens(spark, docs.selectExpr("*", "'' AS lang", "'' AS source"), "")):
        assert plan._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_vector_search(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(30)]  # copies
    rows += [(20, rows[5][1]), (20, rows[20][1]), (7, rows[7][1])]  # ids that occur again, a query's among them
    rows += [(400, [1e6] * 8), (401, [-3e5] * 8), (402, [0.0] * 8), (403, [1.0] * 3), (404, [2.0] * 3), (420, [])]
    odd = [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (303, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").withColumn("row", F.lit("another column"))
    found = vector_search.top_k(vectors, F.col("id") % 20 == 0, 5).collect()
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows]
    expected = []
    for at, (q, x) in enumerate(whole):
        if q % 20 == 0:
            best = sorted((-int(x @ v), i) for n, (i, v) in enumerate(whole) if n != at and len(v) == len(x))[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert not vector_search.top_k(vectors.filter("false"), F.col("id") % 20 == 0, 5).collect()


def test_personal_data(spark):
    # Made-up identifiers: a number of the usual test range for cards, and documentation addresses.
    text = "mail a.b@example.com or 4111 1111 1111 1111, +1 (555) 010-9999 from 192.0.2.7 not 300.1.1.1 or 4111111111111112"
    rows = [(1, text), (2, None), (3, ""), (1, text)]
    found = personal_data.find(frame(spark, rows)).collect()
    spans = {r["doc_id"]: [(text[s["start"]:s["end"]]) for s in r["spans"]] for r in found}
    assert len(found) == 4 and spans[2] == spans[3] == []
    assert spans[1] == ["a.b@example.com", "4111 1111 1111 1111", "+1 (555) 010-9999", "192.0.2.7"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(frame(spark, rows)).collect()}
    assert masked[1].startswith("mail [EMAIL] or [CARD], [PHONE] from [IP] not 300.1.1.1") and masked[2] is None


def test_contexts_find_unseen_identifiers(spark):
    # Made-up addresses always follow the same words; one of them fits no fixed pattern.
    rows = [(i, f"note {i} reach me: user{i}@example.com thanks") for i in range(40)] + [(99, "please reach me: user7777-local thanks")]
    found = {r["doc_id"]: r for r in personal_data.find(frame(spark, rows)).collect()}
    assert len(found[99]["base"]) == 0
    assert [rows[40][1][s["start"]:s["end"]] for s in found[99]["spans"]] == ["user7777-local"]


def test_contexts_find_unseen_phone_numbers(spark):
    # Made-up numbers after the same words; those of the last rows lack the country code that the fixed pattern needs.
    rows = [(i, f"note {i} call me at +1 ({200 + i}) 555-{1000 + i} thanks") for i in range(60)]
    rows += [(100 + i, f"room 12 call me at ({300 + i}) 555 {2000 + i}, thanks for 1234 notes") for i in range(10)]
    found = {r["doc_id"]: r for r in personal_data.find(frame(spark, rows)).collect()}
    for i in range(10):
        row, text = found[100 + i], rows[60 + i][1]
        assert row["base"] == [] and [text[s["start"]:s["end"]] for s in row["spans"]] == [f"({300 + i}) 555 {2000 + i}"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(frame(spark, rows)).collect()}
    assert masked[100] == "room 12 call me at [PHONE], thanks for 1234 notes"


def test_words_before_an_identifier_may_hold_another(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"user{i}@example.com phone: +1 ({200 + i}) 555-{1000 + i}") for i in range(9)]
    rows.append((99, "user5@example.com phone: 555-7777"))
    found = {r["doc_id"]: r for r in personal_data.find(frame(spark, [(i, "by " + t) for i, t in rows])).collect()}
    text = "by " + rows[9][1]
    assert [text[s["start"]:s["end"]] for s in found[99]["spans"]] == ["user5@example.com", "555-7777"]


def test_words_before_an_identifier_may_be_long(spark):
    # Made-up addresses after a link of more than a hundred characters.
    link = "https://example.com/" + "people/" * 15
    rows = [(i, f"note {i} see {link} user{i}@example.com thanks") for i in range(9)] + [(99, f"see {link} user7777-local thanks")]
    found = {r["doc_id"]: r for r in personal_data.find(frame(spark, rows)).collect()}
    assert [rows[9][1][s["start"]:s["end"]] for s in found[99]["spans"]] == ["user7777-local"]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    lexicon = {"en": "the and with that from house thing water".split(), "de": "der und mit dass aus haus ding wasser".split()}
    text = lambda lang, n: " ".join(rng.choice(lexicon[lang]) for _ in range(n))
    model = language.fit([text(lang, 60) for lang in ("en", "de") * 30], ["en", "de"] * 30)
    rows = [(i, text(("en", "de")[i % 2], 20)) for i in range(40)] + [(90, None), (91, ""), (92, "12 !"), (93, "wasser " * 3000)]
    found = {r["doc_id"]: r for r in language.identify(frame(spark, rows), model).collect()}
    assert [found[i]["lang_pred"] for i in range(40)] == ["en", "de"] * 20
    assert [found[i]["lang_pred"] for i in (90, 91, 92, 93)] == ["und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_are_learned_from_distinct_texts_of_each(spark, monkeypatch):
    rows = [(f"the house number {i}", "en") for i in range(300)] * 2 + [(f"das haus nummer {i}", "de") for i in range(3)]
    monkeypatch.setattr(language, "fit", lambda texts, labels: list(zip(texts, labels)))
    learned = language.train(spark.createDataFrame(rows, "text string, lang string"), 20)
    assert len(set(learned)) == len(learned)
    assert Counter(lang for _, lang in learned) == {"en": 20, "de": 3}


def test_main_text_of_pages(spark):
    page = ("<html><body><nav><ul><li>Home<li>News</ul></nav><script>var t='</p>'</script><article><h1>Title &amp; more</h1>"
            "<p>First  paragraph <b>of</b>\nthe article number {0}.<p>Second one</article><div class=comments><p>Nice!</p></div>"
            "<footer>&copy; us</footer></body></html>")
    pages = [(i, page.format(i)) for i in range(30)] + [(90, None), (91, ""), (92, "<p")]
    df = spark.createDataFrame(pages, "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(df, html_text.fit(df)).collect()}
    for i in range(30):
        assert found[i] == f"Title & more\n\nFirst paragraph of the article number {i}.\n\nSecond one"
    assert found[90] == found[91] == ""


@pytest.mark.parametrize("page, texts", [
    # Made-up tags with stray, missing and doubled quotes.
    ("<a href=x title=don't>text</a><p>it's</p>", ["text", "it's"]),
    ('<p title="a"b">Hello', ["Hello"]),
    ('<p title="a > b" class=\'c>d\'>one<p id= "x" >two', ["one", "two"]),
    ('<p "a">one</p><p title=>two</p><p a=b"c>three "four"</p>', ["one", "two", 'three "four"']),
    ('<p title="never closed>one</p><p>two', ["one", "two"]),
    ("<script data-x=\"a>b\">if (a < b) 'x'</script>after<scripted>word</scripted>", ["after", "word"]),
    ("5 < 6 and a<b", ["5 < 6 and a<b"]),
])
def test_quotes_in_tags(page, texts):
    assert [text for text, _ in html_text.blocks(page)] == texts


def test_benchmark_leaks(spark, texts):
    rng = random.Random(5)
    item = lambda: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(25))
    bench = [(i, item()) for i in range(20)] + [(50, None), (51, "")]
    altered = bench[2][1].split()
    altered[5] = altered[9] = "changed"
    docs = texts + [(500, "so " * 30 + bench[1][1].upper() + " end" * 30), (501, " ".join(altered))]
    found = decontamination.leaks(frame(spark, docs), spark.createDataFrame(bench, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(500, 1), (501, 2)}


def test_leaks_of_long_items(spark, texts):
    rng = random.Random(6)
    item = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    bench = [(i, item(300)) for i in range(4)] + [(10 + i, item(25)) for i in range(10)]
    # Every other word of the second item is replaced, which leaves a bit more than half.
    altered = [w if i % 2 == 0 or i % 10 == 1 else "changed" for i, w in enumerate(bench[1][1])]
    docs = texts + [(500, "so " * 33 + " ".join(bench[0][1]) + " end" * 30), (501, "so " * 7 + " ".join(altered)),
                    (502, " ".join(bench[2][1][:100]))]
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in bench], "item_id long, text string")
    found = decontamination.leaks(frame(spark, docs), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(500, 0), (501, 1)}


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert passages.without_repeated_passages(docs).count() == 0
    assert repeated_bytes.without_repeated_bytes(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert personal_data.find(docs).count() == 0
    assert decontamination.leaks(docs, spark.createDataFrame([(1, "a b c d")], "item_id long, text string")).count() == 0
    assert language.identify(docs, language.train(docs.selectExpr("*", "'en' as lang"))).count() == 0


def test_extra_columns_with_clashing_names(spark, texts):
    """Columns named like those that the operators make change no result."""
    docs = frame(spark, texts)
    names = ("id", "key", "base", "spans", "extra", "same", "group", "block", "lang_pred", "score", "token_ids", "decoded", "kept")
    crowded = docs.select("*", *(F.lit("x").alias(n) for n in names))
    rows = lambda df: Counter(str(r) for r in df.collect())
    for job in (passages.without_repeated_passages, repeated_bytes.without_repeated_bytes, near_duplicates.near_duplicates):
        assert rows(job(crowded)) == rows(job(docs))
    masked = personal_data.mask(crowded)
    assert masked.columns == crowded.columns and rows(masked.select("doc_id", "text")) == rows(personal_data.mask(docs))
    assert rows(personal_data.find(crowded).select("doc_id", "spans")) == rows(personal_data.find(docs).select("doc_id", "spans"))
    model = language.fit(["the water of", "das wasser von"], ["en", "de"])
    kinds = ("doc_id", "lang_pred", "score")
    assert rows(language.identify(crowded, model).select(*kinds)) == rows(language.identify(docs, model).select(*kinds))
    path = bpe.default_tokenizer()
    assert rows(bpe.encode(crowded, path).select("doc_id", "token_ids")) == rows(bpe.encode(docs, path).select("doc_id", "token_ids"))


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = corpus_pipeline.run(spark, folder)
    assert result.filter("NOT round_trip").count() == 0
    assert 0 < result.count() < spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
