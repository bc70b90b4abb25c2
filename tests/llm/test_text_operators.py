"""Operators on single texts, against plain Python over small rows with odd values."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streetwise.llm import byte_bpe, quality_rules, secret_scan, token_files, toxicity, weak_labels
from streetwise.llm.word_tokens import default_tokenizer
from streetwise.session import new_run_dir

SCHEMA = "doc_id bigint, text string, secrets string, score string, words string"
ODD = [None, "", " \n\t ", "a", "The cat sat on the mat. " * 400, "Ünïcode 😀 é ½ Ⅷ 漢字\x1c x", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a row without id, and further columns named like the operators' own."""
    rows = [(i, t, "mine", "mine", None) for i, t in enumerate(ODD)] + [(6, "same text here", None, None, "x"), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_secret_spans_equal_regular_expressions(spark):
    patterns = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
    }
    # Credentials made up for this test.
    parts = ["password", "Token", "secret", "api_key", " ", "=", ":", '"', "abc12345", "é", "\n", "AKIAABCDEFGH1234", "AKIA", "0123456789abcdef" * 2, "de"]
    pick = random.Random(7)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    scan = secret_scan.scanner(secret_scan.RULES)
    for text in texts:
        wanted = sorted(
            (m.start(), m.end(), i)
            for i, (pattern, group, least) in enumerate(patterns.values())
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        )
        assert [s for s in scan.spans(text) if s[2] < 3] == wanted, text


def test_secrets_of_a_long_text_without_breaks():
    # Made up: a million characters that each could begin a token, and one real one at their end.
    text = "eyJ" * 350_000 + ".payload.signature" + " AKIA" * 1000 + "deadbeef" * 50_000
    began = time.process_time()
    spans = secret_scan.scanner(secret_scan.RULES).spans(text)
    assert [(a, b) for a, b, _ in spans] == [(0, 1_050_018), (1_055_018, 1_455_018)]
    assert time.process_time() - began < 20


def test_redaction_leaves_no_secret_and_other_text_alone(spark, odd_docs):
    row = (1, "my password = hunter2hunter2 and more", None, None, None)  # made up
    masked = secret_scan.redact(spark.createDataFrame([row], SCHEMA)).first()
    assert masked.text == "my [secret] and more"
    assert sorted(map(str, secret_scan.redact(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))


def test_quality_measures_equal_plain_python(spark, odd_docs):
    texts = {i: t for i, t in enumerate(ODD)} | {20: "a b c\na b c\n\n# | x a b c", 21: "x x x x x x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated),
        ), i
    assert quality_rules.judge_documents(odd_docs).count() == odd_docs.count()
    assert quality_rules.judge_documents(odd_docs.limit(0)).count() == 0


def test_rule_order_does_not_change_the_verdict(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rules = quality_rules.default_rules()
    kept = [{r.doc_id for r in quality_rules.judge_documents(docs, order).where("kept").collect()} for order in (rules, rules[::-1])]
    assert kept[0] == kept[1] and kept[0]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, odd_docs):
    ranks = byte_bpe.default_ranks()
    encoding = byte_bpe._encoding(ranks)
    rows = byte_bpe.decode_corpus(byte_bpe.encode_corpus(odd_docs, ranks, block_tokens=50), ranks).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.text_bytes).decode() == text
    assert byte_bpe.encode_corpus(odd_docs.limit(0), ranks).count() == 0


def test_token_files_hold_every_document_in_order(spark, odd_docs):
    from tokenizers import Tokenizer

    path = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(odd_docs, path, default_tokenizer(), end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for r in rows:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    assert len(rows) == odd_docs.count()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)


def test_toxicity_of_held_out_documents(spark, data_dir, odd_docs):
    root = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    judged = toxicity.with_toxicity(docs.join(labels.where(held_out), "doc_id"), model)
    caught, toxic, wrong, clean = judged.agg(
        *(F.count_if(F.expr(c)) for c in ("toxic = 1 and toxicity >= 0.3", "toxic = 1", "toxic = 0 and toxicity >= 0.3", "toxic = 0"))
    ).first()
    assert caught >= 0.8 * toxic and wrong <= 0.03 * clean
    assert toxicity.with_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.with_toxicity(odd_docs, nothing).select("toxicity").distinct().count() == 1


def labelled_texts(spark, toxic, ordinary):
    """Documents and labels from phrases, each between the same plain words; all made up for these tests."""
    pick = random.Random(3)
    plain = "the house stands near a river and people walk there on quiet days".split()
    rows = [(" ".join([*pick.choices(plain, k=8), phrase, *pick.choices(plain, k=8)]), c) for c, of in ((1, toxic), (0, ordinary)) for phrase in of]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    return docs, spark.createDataFrame([(i, c) for i, (_, c) in enumerate(rows)], "doc_id bigint, toxic int")


def test_toxicity_ratios_equal_plain_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BEYOND_CHANCE", -1)  # all of them, not only the telling ones
    docs, labels = labelled_texts(spark, ["drop dead", "Schlampe", "dead weight"], ["drop it", "garden", "ünlü garden"])
    docs = docs.union(spark.createDataFrame([(90, "gardens deadline"), (91, None), (92, "")], docs.schema))
    counts = toxicity.count_evidence(docs.join(labels, "doc_id", "left").coalesce(1))
    words = [(re.findall(r"[^\W\d_]+", (r.text or "").lower()), r.toxic) for r in docs.join(labels, "doc_id", "left").collect()]

    seen, pairs, letters = ({0: Counter(), 1: Counter(), None: Counter()} for _ in range(3))
    for text, toxic in words:
        seen[toxic].update(set(text))
        pairs[toxic].update(set(zip(text, text[1:])))
        for padded in ("\0" * 4 + w + " " for w in set(text)):
            letters[toxic].update(padded[i : i + 5] for i in range(len(padded) - 4))

    def share(of, event, among, shorter):
        total, kinds = sum(of[e] for e in among), sum(of[e] > 0 for e in among)
        return max(of[event] - 0.75, 0) / max(total, 1) + (0.75 * kinds / total if total else 1) * shorter

    wanted = []
    for table in (seen, pairs):
        known = [e for e in table[0] | table[1] if table[0][e] + table[1][e] > 1]
        total = sum(table[0][e] + table[1][e] for e in known)
        for e in known:
            shared = (table[0][e] + table[1][e]) / total
            wanted.append(np.log(share(table[1], e, known, shared) / share(table[0], e, known, shared)))
    got = [r.ratio for r in toxicity.expression_ratios(counts).collect()]
    assert len(got) > 20 and np.allclose(sorted(got), sorted(wanted), atol=1e-9)

    levels = {5: set(letters[0] | letters[1] | letters[None])}
    continued = {}
    for size in (4, 3, 2, 1):
        continued[size] = Counter(longer[1:] for longer in levels[size + 1])
        levels[size] = set(continued[size])

    def beside(event):
        return [e for e in levels[len(event)] if e[:-1] == event[:-1]]

    def backoff(event):
        return share(continued[len(event)], event, beside(event), backoff(event[1:]) if event[1:] else 1 / len(levels[1]))

    wanted = {}
    for e in letters[0] | letters[1]:
        key = sum(ord(c) << 12 * (4 - i) for i, c in enumerate(e))
        wanted[key] = np.log(share(letters[1], e, beside(e), backoff(e[1:])) / share(letters[0], e, beside(e), backoff(e[1:])))
    got = {r.key: r.ratio for r in toxicity.letter_ratios(counts).collect() if r.key in wanted}
    assert got.keys() == wanted.keys() and np.allclose([got[k] for k in wanted], list(wanted.values()))


def test_toxicity_reads_whole_words_and_their_neighbours(spark):
    toxic = ["motherfucker", "Schlampe", "salope", "drop dead"]
    ordinary = ["mother", "Schlamm", "salopette", "drop it, a dead end"]
    model = toxicity.fit_toxicity(*labelled_texts(spark, toxic * 80, ordinary * 80))
    texts = spark.createDataFrame([(f"people near the {phrase} there",) for phrase in toxic + ordinary], "text string")
    scores = [r.toxicity for r in toxicity.with_toxicity(texts, model).collect()]
    assert min(scores[:4]) >= 0.3 > max(scores[4:]), scores


def test_toxicity_counts_more_labels_than_the_curve_needs(spark):
    insults = ["".join(random.Random(i).choices("bcdfgklmnprstvwz", k=7)) for i in range(30)]  # made up
    docs, labels = labelled_texts(spark, insults * 40, ["garden"] * 1200)
    model = toxicity.fit_toxicity(docs, labels, sample_rows=30)
    texts = spark.createDataFrame([(f"people near the {word} there",) for word in [*insults, "garden"]], "text string")
    *scores, clean = [r.toxicity for r in toxicity.with_toxicity(texts, model).collect()]
    assert min(scores) >= 0.3 > clean, (scores, clean)


def test_without_both_classes_no_document_is_dropped(spark, out_dir):
    docs = spark.createDataFrame([(i, f"plain text number {i}") for i in range(12)], "doc_id bigint, text string")
    for name, toxic in {"none": [], "null": [None] * 12, "toxic": [1] * 12}.items():
        labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int")
        labels.write.parquet(f"{out_dir}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{out_dir}/{name}").count() == 12, name


def test_weak_labels_find_the_known_quality(spark, data_dir, odd_docs):
    root = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = weak_labels.fit_quality(docs)
    judged = weak_labels.score_quality(docs.join(labels.withColumnRenamed("quality", "known"), "doc_id"), model)
    right, n = judged.agg(F.count_if((F.col("quality") >= 0.5).cast("int") == F.col("known")), F.count("*")).first()
    assert right >= 0.95 * n
    assert weak_labels.score_quality(odd_docs, model).where("quality between 0 and 1").count() == odd_docs.count()
    assert set(weak_labels.score_quality(odd_docs, weak_labels.fit_quality(odd_docs.limit(0))).toPandas()["quality"]) == {0.5}
