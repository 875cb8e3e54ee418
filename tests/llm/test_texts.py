import itertools
import os
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadcast.llm import byte_bpe, language_id, mixing, near_dedup, queries, substring_dedup, token_counts, word_hashes
from roadcast.llm.lexicon import Lexicon, compile_lexicon

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts: nulls, empty, odd white space and characters, special strings, one word without end, copies.
ODD = [
    None, "", " ", "\n", "  a  b\n\n c ", "a" * 3000, "日本語 text 日本語日本語", "I'LL don't we've 's\n's '' s", "a<|endoftext|> b <s>", "x²½ Ⅷ ٣ 12a_b",
    "　x y ​ z\x1c\x00", "🙂🙂 ▁ x", "==== ---- 1234567 89.000,00", "the same text twice", "the same text twice",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "xx" if i % 2 else None, i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int")


def numbered(n, start=0):
    return [f"w{i}" for i in range(start, start + n)]


def test_token_counts_equal_the_librarys(odd_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = queries.tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = token_counts.count_tokens(odd_docs, model, limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(text or "")) for i, text in enumerate(ODD)}
    assert [r.doc_id for r in rows if r.over_limit] == [5]


def test_token_counts_of_made_up_words_equal_the_librarys():
    sentencepiece = pytest.importorskip("sentencepiece")
    model = queries.tokenizer("piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=model), token_counts.TokenCounter(model)
    choose = random.Random(7)
    pieces = [piece for piece in counter.score if len(piece) < 6]
    words = ["".join(choose.choices(pieces, k=4)) + "".join(choose.choices("aeinrst.", k=choose.randrange(9))) for _ in range(3000)]
    assert [counter.count(word) for word in words] == [len(ids) for ids in library.encode(words)]


def test_encoding_equals_the_librarys_and_decodes(odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in byte_bpe.encode_documents(odd_docs, path, lexicon_size=10).collect():
        text = ODD[row.doc_id] or ""
        assert list(memoryview(bytes(row.ids)).cast("I")) == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_lexicon_gives_each_words_output_and_shares_endings(tmp_path):
    words = {f"{a}{b}ing".encode(): f"{a}{b}".encode() * 2 for a in "abcdefgh" for b in "xyz"} | {b"a": b"1", b"ax": b""}
    path = tmp_path / "words"
    path.write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(path))
    assert {word: lexicon.get(word) for word in words} == words
    assert lexicon.get(b"axin") is lexicon.get(b"q") is lexicon.get(b"") is None
    assert len(lexicon.first) < 20


def removed_by_force(texts, window):
    """The kept words of each text, by comparing every window with those of all earlier texts."""
    seen, kept = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        kept[i] = [word for k, word in enumerate(words) if k not in gone]
    return kept


def test_repeated_passages_are_cut_as_by_comparing_all_windows(spark):
    passage = numbered(60)
    texts = {
        1: " ".join(["start", *passage, "end"]), 2: "\t".join([*numbered(30, 500), *passage, *numbered(5, 900)]), 3: " ".join(passage[:49]), 4: " ".join(passage[5:55]),
        5: " ".join(["same"] * 120), 6: " ".join(["other", *["same"] * 70, "tail"]), 7: None, 8: "", 9: " ".join([*passage, *passage]), 10: " ".join(["start", *passage, "end"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, id string")
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: WORD.findall(r.text or "") for r in rows} == removed_by_force(texts, 50)
    assert all(r.n_words - r.n_removed == len(WORD.findall(r.text or "")) for r in rows) and rows[0].id == "x"
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates_are_those_of_comparing_all_pairs(spark):
    base = numbered(200)
    texts = {i: " ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(20, 60)}  # more copies than a short list
    texts |= {1: " ".join(numbered(200, 300)), 2: None, 3: "  ", 4: "Two words", 5: "two WORDS", 6: "two others", 7: " ".join(base[:120])}
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_edited_copies_are_grouped_as_by_comparing_all_pairs(spark):
    # Made-up words: one text of 300, copied with four words changed in each copy, so that most pairs are less than 80 % alike.
    dice = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(100):
        words = list(base)
        for at in dice.sample(range(300), 4):
            words[at] = f"x{i}y{at}"
        texts[i] = " ".join(words)
    sets = [{tuple(words[at : at + 5]) for at in range(296)} for words in map(str.split, texts.values())]
    groups = list(range(100))
    for i, j in itertools.combinations(range(100), 2):
        if groups[i] != groups[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    rows = near_dedup.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups))


def test_language_is_found_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where("doc_id % 4 != 2"))
    found = language_id.identify_languages(docs.where("doc_id % 4 = 2"), model)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.where("lang is not null").count()


def test_texts_without_letters_have_no_language(spark, odd_docs):
    model = language_id.fit_language_model(odd_docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(odd_docs, model).collect()}
    assert found[0] == found[1] == found[2] == found[12] == ("und", 0.0) and found[5] == ("xx", 1.0)
    assert language_id.fit_language_model(odd_docs.limit(0)).predict("text") == ("und", 0.0)


def test_shortage_goes_to_siblings_first(spark):
    # Tokens by language and source; en/a is short, so en/b takes its rest before de gets any.
    rows = [("en", "a", 100), ("en", "b", 10_000), ("de", "c", 10_000)]
    leaves = spark.createDataFrame(rows, "lang string, source string, tokens long")
    weights = {"lang": {"en": 1.0, "de": 1.0}, "source": {}}
    budgets = mixing.leaf_budgets(leaves, ["lang", "source"], weights, F.lit(2000), max_epochs=1)
    assert {r.source: round(r.budget) for r in budgets.collect()} == {"a": 100, "b": 900, "c": 1000}
    over = mixing.leaf_budgets(leaves, ["lang", "source"], weights, F.lit(15_000), max_epochs=1)
    assert {r.source: round(r.budget) for r in over.collect()} == {"a": 100, "b": 7400, "c": 7500}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "x" * 40, "big" if i < 900 else None) for i in range(1000)] + [(2000, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    levels, weights = {"source": "source"}, {"source": {"big": 1.0, "unknown": 1.0}}
    mixed = mixing.mix_sources(docs, levels, weights, budget_share=0.5, max_epochs=4).collect()
    tokens = defaultdict(int)
    for r in mixed:
        tokens[r.source] += r.n_tokens * r.n_copies
    assert tokens == {"big": 2500, None: 2500}
    assert {r.n_copies for r in mixed if r.source is None} == {2, 3}
    assert mixing.mix_sources(docs.limit(0), levels, weights).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_hashing_many_texts_takes_memory_for_few_at_a_time():
    texts = pa.array([" ".join(f"word{i * j % 997}" for j in range(200)) for i in range(3000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["id", "text"])
    tracemalloc.start()
    try:
        found = sum(len(part) for part in near_dedup._sketches(5)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts)
    assert peak < 30e6
