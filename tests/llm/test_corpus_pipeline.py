"""The stages from raw documents to packed sequences, on odd and on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm.common import stored
from candlewick.llm.queries import table
from candlewick.llm.tokens import TextTokens, default_tokenizer


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_rows_and_columns_as_they_were(spark, odd_folder, empty):
    documents = table(spark, odd_folder, "documents")
    # Made-up additions: a very long text, texts without words, and repeated rows without a doc_id.
    longest = " ".join(f"The {i} harbours were quiet." for i in range(60_000))
    texts = [(10**9, longest), (10**9 + 1, ""), (10**9 + 2, " \n\t"), (None, None), (None, "Two words."), (None, "Two words.")]
    added = spark.createDataFrame(texts, "doc_id long, text string")
    documents = documents.unionByName(added, allowMissingColumns=True)
    # Columns under names that the stages use for themselves.
    clashing = {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in ("_key", "_at", "row", "key", "label", "score", "bands")}
    documents = stored(documents.withColumns(clashing).limit(0 if empty else 10**6), "odd-documents")

    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stored(stage(spark, kept, odd_folder), "odd-stage")
        assert kept.schema == documents.schema, name
        assert kept.exceptAll(before).isEmpty(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, odd_folder).toPandas()

    assert empty == packed.empty
    tokens = TextTokens(default_tokenizer())
    want = sorted((-1 if r.doc_id is None else r.doc_id, len(tokens.ids(r.text or "")) + 1) for r in kept.select("doc_id", "text").collect())
    first = packed[packed.start == 0]
    assert sorted(zip(first.doc_id.fillna(-1).astype(int), first.doc_tokens)) == want
    assert packed.length.sum() == sum(n for _, n in want)
