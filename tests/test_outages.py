"""Tests that job results are unchanged when shuffle files and cached blocks are lost mid-run."""

import pytest
from farecraft.plans import offers
from farecraft.schemas import MODEL_WEIGHTS, USER_FLIGHT_RECORDS, USER_PREFERENCE
from farecraft.sources.catalog import read_table
from tests.outages import simulate_node_loss, losing_machines
from tests.support import assert_same_rows


def test_node_loss_triggers_shuffle_recomputation(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    shuffled_df = (
        spark.range(0, 10, 1, 1).mapInArrow(count_rows, "id long").repartition(2, "id")
    )
    assert shuffled_df.collect() == shuffled_df.collect() and rows_computed.value == 10
    simulate_node_loss(spark)
    assert len(shuffled_df.collect()) == 10 and rows_computed.value == 20


@pytest.mark.parametrize("job", [offers.load_flight_info, offers.flight_info_batches])
def test_loads_and_row_numbers_are_unaffected_by_node_loss(spark, tiny, job):
    expected = job(spark, tiny).toArrow()
    with losing_machines(spark):
        assert_same_rows(job(spark, tiny), expected)
