"""Loading delivered files with damaged records, all of them made up for the test."""

from collections import Counter

from quarry.sources.schemas import TRANSACTIONS
from quarry.sources.tables import load_delivery

SOUND = {
    "1,2,3,4,5,7.0,6,7,0": (1, 2, 3, 4, 5, 7.0, 6, 7, 0),
    "1,2,1,0,23,,24,1,1": (1, 2, 1, 0, 23, None, 24, 1, 1),
    ",,,,,,,,": (None,) * 9,
}
DAMAGED = ["1,2,3,n/a,5,7.0,6,7,0", "1,2,3", "1,2,3,4,5,7.0,6,7,0,9", "1,2,3,4,5,7.0,99999999999999999999,7,0", "1,2,3,4,5,seven,6,7,0"]


def test_damaged_csv_records_are_set_apart(spark, tmp_path):
    header = ",".join(TRANSACTIONS.names)
    for k, lines in enumerate([[*SOUND, *DAMAGED[:2]], [*DAMAGED[2:], "1,2,3,4,5,7.0,6,7,0"], []]):
        (tmp_path / f"part-{k}.csv").write_text("\n".join([header, *lines]) + "\n")
    loaded = load_delivery(spark, str(tmp_path), TRANSACTIONS, "test_orders")
    want = Counter([*((*v, None) for v in SOUND.values()), (*SOUND["1,2,3,4,5,7.0,6,7,0"], None), *((None,) * 9 + (raw,) for raw in DAMAGED)])
    assert Counter(map(tuple, loaded.collect())) == want
    assert loaded.select("order_id").count() == loaded.count() == 9
    assert loaded.filter("raw is not null").count() == 5


def test_damaged_json_records_are_set_apart(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"order_id": 1, "user_id": 2}\n{"order_id": "x"}\n{"order_id": 3\n')
    loaded = load_delivery(spark, str(tmp_path), TRANSACTIONS, "test_orders", file_format="json")
    assert {(r.order_id, r.user_id, r.raw) for r in loaded.collect()} == {(1, 2, None), (None, None, '{"order_id": "x"}'), (None, None, '{"order_id": 3')}
