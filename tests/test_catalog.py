from concurrent.futures import ThreadPoolExecutor

from souk.sources.warehouse import Warehouse


def test_parallel_writers_lose_no_entry(spark, tmp_path):
    def write(k):
        own = Warehouse(spark, str(tmp_path))
        for i in range(3):
            own.write(spark.range(k + i), f"t{k}_{i}", "v")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    seen = Warehouse(spark, str(tmp_path))
    assert [seen.read(f"t{k}_{i}", "v").count() for k in range(4) for i in range(3)] == [k + i for k in range(4) for i in range(3)]
