"""Codewords, decoding with wrong answers, and accuracy on held-out documents. All texts are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from keyed_analytics.llm import jobs, language
from keyed_analytics.llm.language import codewords, decode, fit_languages, gram_slots, identify_languages


@pytest.mark.parametrize("n", [2, 3, 4, 6, 7, 30])
def test_codewords_are_far_apart(n):
    codes = codewords(n).astype(int)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= {2: 1, 3: 2}.get(n, codes.shape[1] // 3) and (abs(codes.sum(axis=0)) < n).all()


def test_one_wrong_answer_is_corrected():
    codes = codewords(6)
    model = language.LanguageModel(list("abcdef"), codes, None, np.full(codes.shape[1], 1 / codes.shape[1]))
    for i, code in enumerate(codes):
        for wrong in range(len(code)):
            answers = 4.0 * code
            answers[wrong] *= -1
            assert decode(answers, model)[0] == "abcdef"[i]


def test_pieces_have_the_grams_of_the_whole_text(monkeypatch):
    text = "Some words, é ß 日本語 and more " * 9
    whole = np.concatenate(list(gram_slots(text)))
    assert len(whole) == len(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert (np.concatenate(list(gram_slots(text))) == whole).all()


def test_odd_texts_and_languages(spark):
    rows = [(0, "the house and the garden", "en"), (1, "das Haus und der Garten", "de"), (2, None, "en"), (3, "", None), (4, "12 + 30 = 42!", "de"),
            (5, "THE garden and the trees", None), (6, "und der Wald " * 20_000, None), (6, "und der Wald", None), (7, "猫", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    found = identify_languages(docs, fit_languages(docs)).collect()
    assert [r["language"]["lang"] for r in found[:7]] == ["en", "de", "und", "und", "und", "en", "de"] and len(found) == len(rows)
    assert all(0 <= r["language"]["score"] <= 1 for r in found)
    assert {r["language"]["lang"] for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}
    assert {r["language"]["lang"] for r in identify_languages(docs, fit_languages(docs.where("doc_id = 0"))).collect()} == {"en", "und"}


def test_languages_of_held_out_documents(spark, medium):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = jobs.document_languages(spark, medium).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    right = [r["lang_pred"] == langs[r["doc_id"]] for r in found if r["held_out"]]
    assert len(found) == len(langs) and sum(right) >= 0.98 * len(right)
