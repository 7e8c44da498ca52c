"""Compute features for every streaming event using Spark's keyed state.

Two stateful streams are chained, because the state needs two different grouping keys::

    transactions, entities and their changes ─▶ by account or card ─▶ files ─▶ by customer ─▶ update log
                                                                   app events ─┘

``marks`` normalizes all input to a common schema, ``timelines`` holds the per-key state logic, ``slices``
splits hot keys and merges their partial results, and ``stream`` runs the pipeline.
"""
