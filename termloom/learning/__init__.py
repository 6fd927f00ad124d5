"""Models trained on the release data to generate suggestions for its editors.

All models are trained with Spark aggregations and produce deterministic output.
"""
