"""Test language identification on synthetic languages and held-out documents."""

import math
import random
from collections import Counter
from statistics import fmean

from pyspark.sql import functions as F

from lanewise.llm.documents import assign_fold
from lanewise.llm.language_id import identify_language, language_id_query, train
from tests.llm.corpus import make_docs_df, make_edge_case_docs, random_text
from tests.support import assert_rows, collect_rows


def predict_languages(spark, model, texts):
    rows = (
        identify_language(make_docs_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [row.lang_pred for row in rows]


def pieces(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_predict_language(texts_by_lang, text):
    scores = Counter(dict.fromkeys(texts_by_lang, 0))
    for word in text.split():
        for n in (0, 5, 4, 3, 2, 1):
            counts = {
                lang: Counter(
                    ngram
                    for train_word in train_text.split()
                    for ngram in pieces(train_word, n)
                )
                for lang, train_text in texts_by_lang.items()
            }
            if known_ngrams := [
                ngram
                for ngram in pieces(word, n)
                if any(ngram in c for c in counts.values())
            ]:
                for lang, c in counts.items():
                    scores[lang] += fmean(
                        math.log(c[ngram] / c.total() + 1e-8) for ngram in known_ngrams
                    )
                break
    return scores.most_common(1)[0][0]


def test_matches_reference_per_word_scoring(spark):
    rng = random.Random(3)

    def generate_text(alphabet, n_words):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)
        )

    train_texts = {
        "aa": generate_text("abcd", 61),
        "bb": generate_text("bcdé", 47),
        "cc": generate_text("adéf", 83),
    }
    model = train(
        make_docs_df(spark, [(0, text, lang) for lang, text in train_texts.items()])
    )
    texts = [generate_text("abcdéfg", rng.randint(2, 5)) for _ in range(80)]
    assert predict_languages(spark, model, texts) == [
        reference_predict_language(train_texts, text) for text in texts
    ]


def test_prefers_whole_word_match_and_backs_off_to_ngrams(spark):
    model = train(
        make_docs_df(
            spark, [(1, "kokoro koro roko", "ko"), (2, "lili lila ila kok", "li")]
        )
    )
    texts = ["KOK!", "koko", "lilila", "xrx", "日本"]
    assert predict_languages(spark, model, texts) == ["li", "ko", "li", "ko", "ko"]


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [
        *((n, random_text(n, 10), "common") for n in range(2000)),
        (-1, "ää " * 900, "rare"),
    ]
    model = train(make_docs_df(spark, rows), max_bytes=1400)
    assert model.languages == ["common", "rare"]
    assert 50 < len(model.frequencies[0].features) < 130


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    result = identify_language(docs, train(docs))
    assert collect_rows(result, "doc_id") == collect_rows(docs, "doc_id")
    undetermined = result.filter(
        "lang_pred NOT IN ('en', 'de') OR score NOT BETWEEN 0.5 AND 1"
    )
    assert_rows(undetermined, [(doc_id, "und", 0) for doc_id in (1, 2, 3, None)])

    empty_model = train(make_docs_df(spark, []))
    assert predict_languages(spark, empty_model, ["word"]) == ["und"]
    assert predict_languages(spark, empty_model, []) == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = F.when(assign_fold(3) == 1, "leaked").otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        language_id_query(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) > 250 and sum(
        row.lang == row.lang_pred for row in rows
    ) > 0.98 * len(rows)
