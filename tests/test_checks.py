"""Checks of delivered claims on small rows worked out by hand."""

from decimal import Decimal
from claimsmith.sources import store
from tests.test_reviews import headers


def test_a_plain_commit_keeps_the_last_stream_batch(spark, tmp_path):
    root, one = str(tmp_path), spark.range(1)
    store.commit_version(spark, root, one, 7)
    store.commit_version(spark, root, one)
    assert store.last_batch(spark, root) == 7
