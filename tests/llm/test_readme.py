import re
from pathlib import Path

import tallyhouse.llm


def test_readme_example_runs(spark, sample_dir, tmp_path):
    namespace = {"spark": spark, "folder": tmp_path}
    for table in ("pages", "benchmark"):
        namespace[table] = spark.read.parquet(f"{sample_dir}/{table}.parquet")
    readme = Path(tallyhouse.llm.__file__).with_name("README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert len(namespace["ids"]) == len(namespace["mask"]) == 2048
    assert (
        0
        < spark.read.parquet(str(tmp_path / "shards")).count()
        < namespace["pages"].count()
    )
