"""Customer snapshots by batch: earlier ones stay, untouched buckets are not written again, a stopped batch is invisible."""

import glob
from datetime import date

import pytest

from snowmart.plans import customer_snapshots as by_batch
from snowmart.sources.feeds import FEED_SCHEMAS


@pytest.fixture(scope="module")
def feeds(spark):
    # Made-up customers: 400 in batch 1, one renamed and one added in batch 2, one repeated as it was in batch 3.
    first = [(i, f"CU{i:09d}", f"Name{i}", "Doe", "S", "F", date(2020, 1, 1), 1) for i in range(400)]
    later = [(7, "CU000000007", "Anna", "Doe", "S", "F", date(2020, 2, 1), 2), (900, "CU000000900", None, None, None, None, None, 2),
             (7, "CU000000007", "Anna", "Doe", "S", "F", date(2020, 3, 1), 3)]
    return (spark.createDataFrame(first + later, FEED_SCHEMAS["crm_customers"]),
            spark.createDataFrame([], FEED_SCHEMAS["erp_customers"]))


def test_snapshots_keep_and_reuse(spark, feeds, tmp_path, monkeypatch):
    place = str(tmp_path)

    def customers(batch):
        return {r["customer_key"]: (r["customer_id"], r["first_name"], r["unchanged_since"])
                for r in by_batch.snapshot_as_of(spark, place, batch).collect()}

    assert customers(9) == {}
    assert by_batch.store_snapshots(spark, *feeds, place, max_batches=1, buckets=16) == [1]
    first = customers(1)
    # A batch that stops before it is recorded shows nothing and is done again.
    with monkeypatch.context() as m:
        m.setattr(by_batch, "record_done", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            by_batch.store_snapshots(spark, *feeds, place, buckets=16)
    assert customers(9) == first
    assert by_batch.store_snapshots(spark, *feeds, place, buckets=16) == [2, 3]
    assert by_batch.store_snapshots(spark, *feeds, place, buckets=16) == []
    assert customers(0) == {} and customers(1) == first and len(first) == 400
    id_of_7 = first["CU000000007"][0]
    assert customers(3) == first | {"CU000000007": (id_of_7, "Anna", 2), "CU000000900": (401, None, 2)} == customers(2)
    # Batch 2 touches two buckets at most, batch 3 none.
    written = {run: len(glob.glob(f"{run}/bucket=*")) for run in glob.glob(f"{place}/members/run=*")}
    assert sorted(written.values())[-1] == 16 and all(n <= 2 for n in sorted(written.values())[:-1]) and len(written) == 3
