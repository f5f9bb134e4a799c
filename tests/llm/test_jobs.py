"""Columns that jobs derive from their operator's results."""

import hashlib

from accesslens.llm import jobs


def test_personal_data_counts_and_digest(spark, run_dir):
    # Made-up addresses.
    rows = [(1, "to a@b.example and 1.2.3.4 or 5.6.7.8"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{run_dir}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, run_dir).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 2, 0, 0)
    assert found[1].base_sha256 == hashlib.sha256(b"email:3:14,ip:19:26,ip:30:37").hexdigest()
    assert found[2].n_email == 0 and found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
