"""Fuel price analyses, implemented as DataFrame transformations.

``prices`` are cleaned rows (see ``forecourt.sources.prices``), ``dated_prices`` also have a ``collected_date``, and
``records`` are raw. Names are matched exactly, null keys form their own group, and rows are not deduplicated.
"""
