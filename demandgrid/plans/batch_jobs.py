"""Many experiments on one panel, each with its own model, features and amount of data.

The panel and its features are built once, and the linear models of a feature
preset share one aggregation, whatever their dataset sizes and training caps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.baselines import ZONE_HOUR_KEYS, ZONE_KEYS, mean_predictions
from demandgrid.models.clusters import fit_clusters
from demandgrid.models.tree import fit_tree
from demandgrid.operators.encode import feature_frame
from demandgrid.operators.metrics import experiment_scores, floor_at_zero
from demandgrid.operators.splits import train_cut
from demandgrid.plans import inputs
from demandgrid.plans.experiment_jobs import network_scores, search_svr, svr_scores
from demandgrid.plans.linear_jobs import fit_linear_to_ends
from demandgrid.plans.tree_jobs import tree_predictions
from demandgrid.plans.tuning_jobs import search_linear, search_tree
from demandgrid.session import cut_lineage, run_folder

BASELINES = {"baseline": ZONE_KEYS, "betterbaseline": ZONE_HOUR_KEYS}
MODELS = (*BASELINES, "linear", "svr", "dtr", "nnr", "autolinear", "autosvr", "autodtr")
SCHEMA = (
    "run int, model string, preset int, feature_count long, hidden_units long, train_rows long, test_rows long, mae double, rmsd double, r2 double"
)


@dataclass(frozen=True)
class Experiment:
    """One run: a model with its options.

    ``size`` keeps only the panel's first rows, ``max_train`` trains on no more
    than so many rows and leaves the test rows where they are; baselines ignore
    it. ``hidden_share`` is the network's hidden layer as a share of its inputs.
    """

    model: str
    preset: int = 4
    size: int | None = None
    max_train: int | None = None
    hidden_share: float = 1.0

    def __post_init__(self):
        if self.model not in MODELS:
            raise ValueError(f"unknown model {self.model!r}; choose one of {', '.join(MODELS)}")
        if self.preset not in FT.PRESETS:
            raise ValueError(f"unknown feature preset {self.preset!r}; choose one of {', '.join(map(str, FT.PRESETS))}")

    def bounds(self, rows: int) -> tuple[int, int, int]:
        """Last id trained on, last id before the test rows, and last id used."""
        size = rows if self.size is None else min(self.size, rows)
        cut = train_cut(size)
        capped = self.max_train is not None and self.model not in BASELINES
        return (min(cut, self.max_train) if capped else cut), cut, size


def _scores(spark: SparkSession, experiment: Experiment, split, templates, tokens: int) -> tuple[DataFrame, int | None]:
    """(scores row, hidden units) of a model that is fitted on its own."""
    train, test, last = split
    name = experiment.model
    if name == "nnr":
        hidden = max(1, int(tokens * experiment.hidden_share))
        return network_scores(spark, split, templates, hidden), hidden
    if name == "dtr":
        return experiment_scores(tree_predictions(fit_tree(train, templates), test), name, last), None
    if name == "svr":
        return svr_scores(spark, split, templates=templates), None
    if name == "autolinear":
        return search_linear(spark, split, templates).scores, None
    return (search_tree if name == "autodtr" else search_svr)(spark, split, templates)[1], None


def run_experiments(spark: SparkSession, panel: DataFrame, hourly: DataFrame, experiments: Sequence[Experiment]) -> DataFrame:
    """Scores of every experiment on ``panel``, with what it was run on; what a run lacks is null."""
    wanted = {e.preset for e in experiments if e.model not in BASELINES}
    base = sorted({t for preset in wanted for t in FT.PRESETS[preset] + (FT.PRESETS[2] if preset == 3 else ())} - {FT.CLUSTER})
    rows = cut_lineage(feature_frame(panel, base or [FT.ZONE], hourly=hourly))
    count = rows.count()
    linear = {}
    for preset in {e.preset for e in experiments if e.model == "linear" and e.preset != 3}:
        ends = sorted({e.bounds(count)[0] for e in experiments if e.model == "linear" and e.preset == preset})
        linear[preset] = fit_linear_to_ends(rows, FT.PRESETS[preset], ends)

    results = []
    for number, experiment in enumerate(experiments, start=1):
        last, cut, size = experiment.bounds(count)
        train, test = rows.where(F.col("id") <= last), rows.where((F.col("id") > cut) & (F.col("id") <= size))
        templates, tokens, hidden, preset = FT.PRESETS[experiment.preset], None, None, experiment.preset
        if experiment.model in BASELINES:
            preset = None
            scores = experiment_scores(mean_predictions(train, test, BASELINES[experiment.model]), experiment.model, last)
        else:
            if preset == 3:
                clusters = fit_clusters(train, FT.PRESETS[2])
                train, test = (cut_lineage(clusters.assign(part, out=FT.CLUSTER)) for part in (train, test))
            if experiment.model == "linear":
                model, tokens = linear[preset][last] if preset != 3 else fit_linear_to_ends(train, templates, [last])[last]
                predictions = model.predict(test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))
                scores = experiment_scores(predictions, "linear", last)
            else:
                tokens = train.select(F.explode(FT.tokens(templates)).alias("token")).distinct().count()
                scores, hidden = _scores(spark, experiment, (train, test, last), templates, tokens)
        row = scores.first()
        results.append((number, experiment.model, preset, tokens, hidden, row.train_rows, row.test_rows, row.mae, row.rmsd, row.r2))
    folder = run_folder(spark, "experiments")
    spark.createDataFrame(results, SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def run_experiment_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven runs that show what the model, features, amount of data and hidden layer each change."""
    panel = cut_lineage(inputs.panel(spark, data_dir))
    count = panel.count()
    experiments = [
        Experiment("betterbaseline", max_train=1000),
        Experiment("linear", preset=1),
        Experiment("linear", preset=1, size=count // 2),
        Experiment("linear", preset=1, max_train=train_cut(count) // 2),
        Experiment("dtr", preset=2),
        Experiment("svr", preset=1),
        Experiment("nnr", preset=1, hidden_share=0.5),
    ]
    return run_experiments(spark, panel, inputs.hourly_weather(spark, data_dir), experiments)
