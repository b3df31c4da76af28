"""Fill-in-the-middle texts against plain cutting, and exact restoring. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from keyed_analytics.llm.infilling import UNIT, UnitSkipList, fill_in_middle, restored_text

ODD = [None, "", " ", "\n\t ", "one", " a  b ", "É́ ñ\n\n日本語 \U0001F600 ", "x <S> y", "<<S ><P <M", "ends in < and <M", "a b c d"]


def test_every_rank_has_its_place():
    rng = random.Random(1)
    for text in ["", " ", *("".join(rng.choice("ab \n\U0001F600") for _ in range(rng.randrange(3000))) for _ in range(40))]:
        units = re.findall(UNIT, text)
        found, ends = UnitSkipList(text), [0]
        for unit in units:
            ends.append(ends[-1] + len(unit))
        assert found.units == len(units) and [found.place(rank) for rank in range(len(ends))] == ends


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(UNIT, text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_by_their_draws_and_restored_exactly(spark):
    rng = random.Random(2)
    texts = ODD * 6 + ["".join(rng.choice(["word", " ", "\n", "é", "<", "S>"]) for _ in range(rng.randrange(60))) for _ in range(150)] + ["long text " * 50_000]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(texts)] + [(3, ODD[3], "mine", 5)],
                                 "doc_id long, text string, form string, infill int")
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("infill.text"), F.col("infill.form"))).collect()
    assert len(rows) == len(texts) + 1 and {r["infill"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row["infill"]) == expected(row["doc_id"], row["text"])
        assert row["restored"] == (row["text"] or "") and row["form"] == "mine"


def test_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert [r["infill"]["text"] is not None for r in fill_in_middle(docs, percent=100).collect()] == [True, True]
    assert fill_in_middle(docs.limit(0)).count() == 0
