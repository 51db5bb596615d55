"""Probability of absorption in a goal state, for one small Markov chain per group.

Spark aggregates the transitions, so Python receives one row per state pair regardless of volume.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def absorption_probabilities(transitions_df: DataFrame, goal: str) -> DataFrame:
    """Return ``visits`` and the ``probability`` of reaching ``goal`` per ``chain`` and ``state``.

    ``transitions_df`` holds the ``count`` of transitions from each ``origin`` to each ``state``.
    ``origin`` is null at the start of a path. A visit with no outgoing transition counts as a loss.
    """
    return transitions_df.groupBy("chain").applyInPandas(
        lambda chain_pdf: _solve_chain(chain_pdf, goal),
        "chain string, state string, visits long, probability double",
    )


def _solve_chain(chain_pdf: pd.DataFrame, goal: str) -> pd.DataFrame:
    visits = chain_pdf[chain_pdf["state"] != goal].groupby("state")["count"].sum()
    transitions = chain_pdf.dropna(subset="origin")
    origins = visits.index.get_indexer(transitions["origin"])
    # The goal is not in the index, so get_indexer returns -1, which selects the extra last column.
    targets = visits.index.get_indexer(transitions["state"])
    transition_matrix = np.zeros((len(visits), len(visits) + 1))
    transition_matrix[origins, targets] = (
        transitions["count"].to_numpy() / visits.to_numpy()[origins]
    )
    transient_probs = transition_matrix[:, :-1]
    goal_probs = transition_matrix[:, -1]

    # Solve only for states that can reach the goal, so that all others stay at exactly zero.
    can_reach_goal = goal_probs > 0
    while (
        frontier := transient_probs[:, can_reach_goal].any(axis=1) & ~can_reach_goal
    ).any():
        can_reach_goal |= frontier
    probability = np.zeros(len(visits))
    system_matrix = (
        np.eye(can_reach_goal.sum())
        - transient_probs[np.ix_(can_reach_goal, can_reach_goal)]
    )
    probability[can_reach_goal] = np.linalg.solve(
        system_matrix, goal_probs[can_reach_goal]
    ).clip(0, 1)
    return visits.reset_index(name="visits").assign(
        chain=chain_pdf["chain"].iloc[0], probability=probability
    )
