"""Catchment growth that checkpoints every round so an interrupted run can resume."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.model import DEFAULT_MODEL, CatchmentModel
from hinterland.operators import growth
from hinterland.operators.growth import Catchments
from hinterland.sources.stored import StoredTable

log = logging.getLogger(__name__)


def grow_with_checkpoints(
    places: DataFrame,
    checkpoint_dir: str,
    model: CatchmentModel = DEFAULT_MODEL,
    stop_after: int | None = None,
) -> Catchments:
    """Grow catchments from the last committed round until finished or at round ``stop_after``.

    Each round appends its assignments and then the updated weights of the hubs that gained points.
    The second write commits the round. An interrupted round is rerun and, because it is
    deterministic, stored exactly once. Every call with the same ``checkpoint_dir`` must use the
    same places; resuming with a different model raises ``ValueError``.
    """
    spark = places.sparkSession
    hubs = StoredTable(spark, f"{checkpoint_dir}/hubs")
    assignments = StoredTable(spark, f"{checkpoint_dir}/assignments")

    def with_committed_assignments(state: Catchments) -> Catchments:
        committed = assignments.read().filter(
            F.col("iteration_captured") <= state.round_no
        )
        return replace(state, rounds=(committed,))

    state = growth.start(places, model)
    if hubs.exists():
        state = with_committed_assignments(_restore_saved_weights(state, hubs))
        log.info("Continuing after round %d", state.round_no)

    state_iter = growth.advance(state)
    while not state.finished and (stop_after is None or state.round_no < stop_after):
        state = next(state_iter)
        assignments.append(
            growth.select_winning_pairs(state.rounds[-1:]), state.round_no
        )
        round_col = F.lit(state.round_no).alias(
            "round_no", metadata={"model": repr(model)}
        )
        hubs.append(state.weights.select("*", round_col), state.round_no)
    return with_committed_assignments(state) if state.round_no else state


def _restore_saved_weights(state: Catchments, hubs: StoredTable) -> Catchments:
    """Fast-forward an initial state to the last round with checkpointed weights."""
    checkpoint_df = hubs.read()
    round_no = hubs.last_step()
    if (saved_model := checkpoint_df.schema["round_no"].metadata["model"]) != repr(
        state.model
    ):
        raise ValueError(f"{hubs.path} holds a run of {saved_model}")
    weights = checkpoint_df.filter(F.col("round_no") == round_no).drop("round_no")
    has_converged = weights.isEmpty()
    return replace(
        state,
        weights=weights,
        round_no=round_no,
        productive_rounds=round_no - 1 if has_converged else round_no,
        finished=has_converged or round_no == state.model.max_rounds,
    )
