"""DataFrame transformations.

``rows``, ``runs``, ``ordering``, ``time_ranges``, ``coverage`` and ``graphs`` are generic building blocks that stay
parallel under key skew. Each of the other modules applies them to one record type.
"""
