"""DataFrame transformations.

Raw loads may contain any number of versions of a bar. ``bars.get_latest_bars`` deduplicates them to one row
per ticker and date, which bounds each ticker's series by the number of calendar days. Operators whose input
is named ``bars``, ``silver`` or ``features`` require deduplicated data; those that take ``loads`` don't.
"""
