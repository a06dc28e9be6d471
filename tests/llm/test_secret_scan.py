"""Test the CRF against brute-force enumeration and the scanner on unseen secrets. All credentials are synthetic."""

import itertools

import numpy as np
import pytest

from martworks.llm.arrays import lengths_to_offsets
from martworks.llm.crf import FORBIDDEN_SCORE, INSIDE, OUTSIDE, Crf

HEX = "9f86d081884c7d659a2feaa0c55ad015"


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    offsets = lengths_to_offsets(rng.integers(0, 7, 12))
    transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    crf = Crf(np.zeros((1, 2)), transitions)
    emissions = rng.normal(-2, 3, (offsets[-1], 2))
    expected_labels, expected_marginals = [], []
    for start, end in itertools.pairwise(offsets):
        paths = np.array(
            [(0, *path, 0) for path in itertools.product(range(3), repeat=end - start)]
        )
        emission_scores = np.pad(emissions[start:end], ((1, 1), (1, 0)))[
            np.arange(paths.shape[1]), paths
        ]
        scores = emission_scores.sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        expected_labels.extend(paths[scores.argmax(), 1:-1])
        expected_marginals.extend(
            np.average(np.eye(3)[paths], axis=0, weights=np.exp(scores))[1:-1]
        )
    assert (
        crf.decode(emissions, offsets).tolist()
        == crf.viterbi(emissions, offsets).tolist()
        == expected_labels
    )
    assert crf.expectations(emissions, offsets)[0] == pytest.approx(
        np.array(expected_marginals)
    )
