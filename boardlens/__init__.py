"""boardlens: Spark jobs over directories of dial-up bulletin board listings.

The package turns raw inputs (index pages, downloaded listing files, JSON-lines
record feeds and an area-code lookup) into board records, enriches them with
area code, region label and years active, and builds per-year and per-region
reports. Every operator is a DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst can prune, push down and code-generate the work.
"""

__version__ = "0.1.0"
