"""Every corpus operator runs on executors that have the third-party packages, but not this one."""

from tests.workers import run_elsewhere

CODE = """
from spanscope.llm import alignment, decontamination, embedding_dedup, exact_dedup, language, line_dedup, minhash, mixing, packing, personal_data, quality, spelling, toxicity
docs = spark.range(12).selectExpr("id as doc_id", "concat('some words that stand here ', id, ' and there') as text", "'en' as lang", "'s' as source")
labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality", "cast(doc_id % 2 as int) as toxic")
found = [
    alignment.align_tokens(docs), decontamination.find_passages(docs, docs.withColumnRenamed("doc_id", "item_id")), exact_dedup.copy_groups(docs),
    language.identify(docs, docs), line_dedup.drop_shared_lines(docs), minhash.near_duplicates(docs), mixing.mix(docs, {"source": ("source", {})}), packing.pack(docs),
    personal_data.find_personal_data(docs), quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels), spelling.spelling_groups(spelling.count_words(docs)),
    embedding_dedup.near_vectors(spark.range(9).selectExpr("id as vec_id", "array(1.0, id) as embedding")),
]
for rows in found:
    assert rows.count() > 0
    rows.collect()
"""


def test_operators_travel_with_the_job(tmp_path):
    run_elsewhere(tmp_path, CODE)
