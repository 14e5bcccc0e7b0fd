"""Regularisation tuning and step/iteration sweeps for the gradient-descent linear model.

Every candidate is fitted from the Gram summary of the training rows and scored from the Gram
summary of the validation rows, so a whole tuning report costs one pass over the data however many
candidates, iterations and step sizes it tries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tabfit.operators.linear import Gram, LinearModel, fit_linear_from_gram, gram_mse


@dataclass
class Candidate:
    stage: str
    number: int
    model: LinearModel
    mse: float | None = None
    chosen: bool = False


def pick_best(candidates: Sequence[Candidate]) -> int:
    """Index of the winner: the first starts as best; a later one wins only with a finite, strictly lower MSE."""
    best = 0
    for i in range(1, len(candidates)):
        m = candidates[i].mse
        b = candidates[best].mse
        if m is not None and (b is None or b > m):
            best = i
    return best


def tune_regularization(
    train: Gram,
    validation: Gram,
    baseline_iterations: int = 5,
    baseline_reg: float = 0.1,
    regs: Sequence[float] = (1e-10, 1e-5, 1.0),
    step: float = 1.0,
    iterations: int = 5,
) -> list[Candidate]:
    """Baseline plus one candidate per penalty; exactly one is marked ``chosen``."""
    models = [fit_linear_from_gram(train, baseline_iterations, step, baseline_reg)]
    models += [fit_linear_from_gram(train, iterations, step, r) for r in regs]
    cands = [
        Candidate("baseline" if i == 0 else "reg", i + 1, m, gram_mse(validation, m))
        for i, m in enumerate(models)
    ]
    cands[pick_best(cands)].chosen = True
    return cands


def sweep_step_iterations(
    train: Gram,
    validation: Gram,
    reg: float,
    steps: Sequence[float] = (1e-5, 10.0),
    iterations: Sequence[int] = (5, 500),
) -> list[Candidate]:
    """Validation MSE for every (step, iterations) pair at one penalty; no winner is picked."""
    models = [fit_linear_from_gram(train, it, s, reg) for s in steps for it in iterations]
    return [Candidate("sweep", i + 1, m, gram_mse(validation, m)) for i, m in enumerate(models)]
