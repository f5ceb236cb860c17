import numpy as np

from undertone.limits import TASK_ROWS
from undertone.linalg.arrays import to_matrix
from undertone.linalg.panels import IMAGE, Panels
from undertone.operators.topics import fit_topics


def test_topic_replication_stays_bounded_as_block_count_grows(
    spark, memo_index, tmp_path, configure, monkeypatch
):
    original_release, snapshots = Panels.release, []

    def record_and_release(panels):
        stored_parts = (
            spark.read.parquet(panels._latest.path).select("part").distinct().collect()
        )
        num_bundles = panels._matrices.column_uses().select("bundle").distinct().count()
        snapshots.append(
            (
                [part for (part,) in stored_parts],
                num_bundles <= spark.sparkContext.defaultParallelism,
            )
        )
        original_release(panels)

    def fit_probabilities() -> np.ndarray:
        return to_matrix(
            fit_topics(memo_index, 2, tmp_path)
            .read("term_topics")
            .toArrow()
            .sort_by("term")["vector"]
        )

    baseline = fit_probabilities()
    monkeypatch.setattr(Panels, "release", record_and_release)
    configure({TASK_ROWS.setting: 2})
    np.testing.assert_allclose(fit_probabilities(), baseline, atol=1e-12)
    assert snapshots == [([IMAGE], True)]
