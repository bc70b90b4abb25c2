"""Token counts and source divergences, against the tokenizer library and plain Python."""

import random
import re
from collections import Counter

from streetwise.llm.source_divergence import source_divergence, term_stripes
from streetwise.llm.token_counts import TokenCounter, count_tokens
from streetwise.llm.word_tokens import default_tokenizer


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    pick = random.Random(3)
    parts = ["<|endoftext|>", "<|END", "ΑΣ", "é", "é", "漢字", "😀", "'s", "'LL", "12", "½", "\x1c", "　", " ", "\n", "A", "the", "İ", "ß", "\x00", ">", "."]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(500)]
    texts += ["", "aab" * 3000, "The cat, the CAT. " * 50_000, "same", "same"]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string").selectExpr("*", "text n_tokens", "1 n_bytes")
    got = count_tokens(docs, default_tokenizer()).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = "" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), ascii(text[:80])
    assert count_tokens(docs.limit(0), default_tokenizer()).count() == 0


def test_counter_forgets_words_without_changing_counts():
    few, many = TokenCounter(default_tokenizer(), memory=3), TokenCounter(default_tokenizer())
    text = "one two three four five one, two. three! don't four"
    assert few.count(text) == few.count(text) == many.count(text)


def expected_divergence(rows, fewest_docs, top_terms):
    """The same report by loops over whole documents."""
    rows = [tuple(x or "" for x in row) for row in rows]
    found = []
    for lang in {lang for _, lang, _ in rows}:
        docs = [(re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), source) for text, of, source in rows if of == lang]
        n_docs = Counter(term for terms, _ in docs for term in set(terms))
        kept = {term for term, n in n_docs.items() if n >= fewest_docs}
        counts = {source: Counter() for _, source in docs}
        for terms, source in docs:
            counts[source].update(t for t in terms if t in kept)
        whole = sum(counts.values(), Counter())

        def p(of, term):
            return 1 + 1_000_000_000 * (of[term] + 1) // (sum(of.values()) + len(kept))

        for source, own in counts.items():
            pairs = {s: sum((p(own, t) - p(o, t)) ** 2 // p(o, t) for t in kept) for s, o in counts.items() if s != source}
            terms = {t: (p(own, t) - p(whole, t)) ** 2 // p(whole, t) for t in own if p(own, t) > p(whole, t)}
            for part, values, most in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return found


def test_source_divergence_equals_plain_python(spark):
    pick = random.Random(5)
    words = ["The", "the", "café", "Été", "cat", "cat's", "dog", "漢字", "x1y", "é", "\u0085", "zebra", "\n", "42", "_"]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 9))), pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "c", "", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("once only", "rare", "a"), (None, "rare", "b"), *[("cat " * 2000, "en", "a")] * 3]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 n", "'x' term", "'y' value")
    got = source_divergence(docs, fewest_docs=3, top_terms=4)
    assert sorted(map(tuple, got.select("lang", "source", "part", "item", "value", "rank").collect())) == sorted(expected_divergence(rows, 3, 4))
    assert source_divergence(docs.limit(0)).count() == 0


def test_stripes_handed_on_early_add_up(spark):
    docs = spark.createDataFrame([(f"a b{i} a", "en", "s") for i in range(20)], "text string, lang string, source string").coalesce(1)
    few, many = (term_stripes(docs, most).groupBy("term", "source").sum("n").collect() for most in (2, 1000))
    assert sorted(map(str, few)) == sorted(map(str, many))
    assert term_stripes(docs, 2).count() > term_stripes(docs, 1000).count()
