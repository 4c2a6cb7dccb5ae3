from pyspark.sql.functions import lit

from tallyward.llm.corpus import document_key, select_documents
from tallyward.storage.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, table


def test_select_documents_shuffles_text_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = materialize(table(session, EDGE_CASE_DOCUMENTS))
    keys_df = materialize(
        docs_df.select(document_key().alias("key"), lit(2).alias("copies")).distinct()
    )
    selected_df = select_documents(docs_df, keys_df)

    selected_df.explain()
    # One exchange shuffles the documents and the other shuffles the keys.
    assert capsys.readouterr().out.count("Exchange") == 2
    assert to_multiset(selected_df) == dict.fromkeys(EDGE_CASE_DOCUMENTS, 2)


def test_select_documents_does_not_broadcast_keys(cramped_spark):
    docs_df = table(cramped_spark, EDGE_CASE_DOCUMENTS)
    keys_df = materialize(
        docs_df.select(document_key().alias("key"), lit(1).alias("copies")).distinct()
    )
    assert to_multiset(select_documents(docs_df, keys_df)) == dict.fromkeys(
        EDGE_CASE_DOCUMENTS, 1
    )
