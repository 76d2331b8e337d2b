"""Win probability by deal stage, from an absorbing Markov chain of weekly stage transitions."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from dealtally.model import LOST, WON
from dealtally.operators.history import deal_export_window, is_closed, weekly_records

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WIN_PROBABILITY_SCHEMA = (
    "product string, stage string, moves bigint, win_probability double"
)


def stage_win_probability(history: DataFrame) -> DataFrame:
    """Compute the probability of reaching Won for each product and stage with outgoing transitions.

    The history is aggregated to transition counts, whose size depends on the number of stages
    rather than the number of deals. Each product's chain is then solved exactly.
    """
    records = weekly_records(history, "stage", col("product_flag").alias("product"))
    transitions = (
        records.where(col("stage").isNotNull())
        .withColumn("next_stage", lead("stage").over(deal_export_window()))
        .where(
            col("next_stage").isNotNull() & col("product").isNotNull() & ~is_closed()
        )
        .groupBy("product", "stage", "next_stage")
        .agg(F.count("*").alias("moves"))
    )
    return transitions.groupBy("product").applyInPandas(
        _solve_markov_chain, _WIN_PROBABILITY_SCHEMA
    )


def _solve_markov_chain(chain: pd.DataFrame) -> pd.DataFrame:
    win_probs = _compute_win_probabilities(
        zip(chain["stage"], chain["next_stage"], chain["moves"])
    )
    stages = chain.groupby(["product", "stage"], as_index=False)["moves"].sum()
    return stages.assign(win_probability=stages["stage"].map(win_probs))


def _compute_win_probabilities(
    transitions: Iterable[tuple[str, str, int]],
) -> dict[str, float]:
    """Solve the chain by state elimination, linking each stage's predecessors to its successors.

    The stage with the fewest predecessor-successor pairs is eliminated first to keep the chain
    sparse. Weights are never subtracted, so cycles with a low exit probability lose no precision
    (Grassmann, Taksar and Heyman, 1985).
    """
    transitions = list(transitions)
    graph = {stage: defaultdict(float) for stage, _, _ in transitions}
    predecessors = defaultdict(set)

    def add_edge(stage: str, successor: str, weight: float) -> None:
        # Skip self-loops: they delay absorption but do not change its probability.
        if stage != successor:
            graph[stage][successor] += weight
            predecessors[successor].add(stage)

    def get_priority(stage: str) -> tuple[int, str]:
        return len(predecessors[stage]) * len(graph[stage]), stage

    for stage, successor, count in transitions:
        add_edge(
            stage, successor if successor in graph or successor == WON else LOST, count
        )

    queue = sorted(map(get_priority, graph))
    exit_probs = {}
    while queue:
        _, stage = entry = heapq.heappop(queue)
        if stage not in graph or entry != get_priority(stage):
            continue
        out_edges = graph.pop(stage)
        out_weight = sum(out_edges.values())
        exit_probs[stage] = (
            {dst: w / out_weight for dst, w in out_edges.items()}
            if out_weight
            else {LOST: 1.0}
        )
        for successor in out_edges:
            predecessors[successor].remove(stage)
        for predecessor in predecessors[stage]:
            weight = graph[predecessor].pop(stage)
            for successor, prob in exit_probs[stage].items():
                add_edge(predecessor, successor, weight * prob)
        for neighbour in filter(
            graph.__contains__, predecessors[stage] | out_edges.keys()
        ):
            heapq.heappush(queue, get_priority(neighbour))

    win_probs = {WON: 1.0, LOST: 0.0}
    for stage, out_edges in reversed(exit_probs.items()):
        win_probs[stage] = min(
            sum(prob * win_probs[dst] for dst, prob in out_edges.items()), 1.0
        )
    return win_probs
