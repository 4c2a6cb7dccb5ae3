from tallyward.llm.hamming import find_hamming_edges
from tallyward.storage.workspace import materialize
from tests.llm.support import to_multiset, table


def test_probes_and_buckets_are_not_broadcast(cramped_spark):
    fingerprints_df = materialize(
        table(cramped_spark, [(0,), (7,), (-1,)], "fingerprint long")
    )
    assert set(to_multiset(find_hamming_edges(fingerprints_df, 3))) == {(7, 0)}
