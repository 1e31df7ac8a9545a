"""User-written logic per key on streams."""

import pandas as pd

from tidepool.streaming import keyed


def test_keyed_logic_sees_single_rows_in_order(spark, scratch_dir):
    """Each key's state is its own, and a key can leave rows without output."""
    rows = [(i, ("a", "b", None)[i % 3], None if i % 2 else 100 + i) for i in range(30)]
    spark.createDataFrame(rows[::-1], "seq long, name string, n long").write.parquet(f"{scratch_dir}/in")

    def step(key, seen, row):
        seen = [*seen, row["seq"]]
        return seen, (key[0], row["n"], len(seen)) if seen == sorted(seen) and row["seq"] > 2 else None

    stream = spark.readStream.schema("seq long, name string, n long").parquet(f"{scratch_dir}/in")
    found = keyed.process_keyed(stream, ["name"], ["seq"], keyed.KeyedProcessor("name string, n long, place long", list, step))
    query = (found.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
             .option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert sorted(got, key=str) == sorted([(name, n, i // 3 + 1) for i, name, n in rows if i > 2], key=str)


def test_counting_many_rows_at_once_equals_single_steps():
    """Invented rows; missing and empty names are different keys, and counts go on from the state."""
    names = ["a", None, "", "b", "a", None, "A", "a"] * 3
    rows = pd.DataFrame({"seq": range(len(names)), "position": 0, "user_name": names, "word": names})
    for counter in (keyed.visit_counter(), keyed.word_counter()):
        single, many = {("a",): 5}, {("a",): 5}
        expected = []
        for row in rows.to_dict("records"):
            key = (row["user_name"],)
            single[key], out = counter.step(key, single.get(key, counter.initial()), row)
            expected.append(out)
        found = [x for at in (0, 10) for x in counter.steps(many, rows[at : at + 10 if at == 0 else None]).itertuples(index=False, name=None)]
        assert found == expected and many == single
