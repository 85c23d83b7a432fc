"""Ensemble configs small enough to fit in seconds and verify by brute force."""

from dataclasses import replace

from shelfcast.models.config import DEFAULT_BOOSTED, DEFAULT_FOREST

SMALL_FOREST = replace(DEFAULT_FOREST, trees=3, depth=5)
SMALL_BOOSTED = replace(DEFAULT_BOOSTED, trees=8, learning_rate=0.4)
