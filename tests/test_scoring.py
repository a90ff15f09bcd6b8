"""The served arrest model: streamed scoring, promotion, decay and explanations."""

import numpy as np
import pytest

from blotter.operators import models as M
from blotter.operators.explanations import input_names
from blotter.plans import modelling, scoring
from blotter.schema import INCIDENT_COLUMNS
from blotter.streaming import scoring_stream as stream

HEADER = ",".join(INCIDENT_COLUMNS)
# Made-up incident records for the test.
ONE = "7,HA7,2015-01-01 00:00:00,b,0100,THEFT,d,STREET,true,false,0101,1,2,3,06,4,5,2015,2015-01-02 00:00:00,41.8,-87.6,x"
CHANGED = ONE.replace("THEFT", "NEVER SEEN")
UNPLACED = ONE.replace("7,HA7", "8,HA8").replace("41.8,-87.6", ",")
OTHER = ONE.replace("7,HA7", "9,HA9").replace("STREET", "")


@pytest.fixture(scope="module")
def unit(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("unit")
    modelling.fit_boosted_unit(spark, modelling.model_rows(spark, small_dir), f"{folder}/training").write().save(f"{folder}/model")
    return f"{folder}/model"


def test_records_are_scored_once_across_files_and_restarts(spark, unit, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def scored():
        stream.start_scoring_stream(spark, str(landing), unit, str(tmp_path / "out"), str(tmp_path / "ckpt"), 1).awaitTermination()
        return sorted(map(tuple, stream.scored_incidents(spark, str(tmp_path / "out")).collect()))

    (landing / "page_0.csv").write_text("\n".join([HEADER, ONE, ONE, UNPLACED, "cut,short", ""]))
    first = scored()
    assert [r[0] for r in first] == [7]
    (landing / "page_1.csv").write_text("\n".join([HEADER, ONE, CHANGED, OTHER + "\r", ""]))
    both = scored()
    assert [r[0] for r in both] == [7, 7, 9] and first[0] in both
    assert scored() == both
    lines = spark.createDataFrame([("p", i, x) for i, x in enumerate([HEADER, ONE, CHANGED, OTHER], 1)], "file_name string, line_no long, line string")
    batch = M.scored_rows(modelling.PipelineModel.load(unit).transform(scoring.landed_model_rows(lines)))
    assert sorted(map(tuple, batch.collect())) == both


def test_the_better_model_is_promoted(spark, tables_dir):
    found = {r.model: r for r in scoring.retrain_and_promote(spark, tables_dir).collect()}
    current, retrained = found["current"], found["retrained"]
    assert current.test_rows == retrained.test_rows >= 300
    assert retrained.promoted == (retrained.auc_pr > current.auc_pr) != current.promoted
    assert min(current.auc_roc, retrained.auc_roc) >= 0.65
    assert 0 < retrained.train_rows != current.train_rows


def test_decay_covers_every_later_year(spark, tables_dir):
    rows = scoring.model_decay_by_year(spark, tables_dir).collect()
    assert sorted(r.year for r in rows) == list(range(2016, 2027))
    assert all(r.auc_roc >= 0.65 and r.auc_pr > r.arrest_share for r in rows if r.test_rows >= 300)


def test_contributions_add_up_to_the_log_odds(spark, small_dir):
    rows = scoring.prediction_explanations(spark, small_dir).toPandas()
    assert len(rows) and rows["base"].nunique() == 1
    odds = np.log(rows["probability"] / (1 - rows["probability"]))
    contributions = np.stack(rows["contributions"])
    assert np.allclose(rows["base"] + contributions.sum(axis=1), odds, atol=1e-9)
    assert rows["main_input"].tolist() == [input_names()[i] for i in np.abs(contributions).argmax(axis=1)]
