"""lineagebook: turn drifting periodic releases into one clean history per entity, on Spark.

The worked domain is school inspections: monthly workbooks whose column names drift,
a register of schools, and stated links between predecessor and successor schools.
Every operator is a ``DataFrame -> DataFrame`` function; the pipelines in
:mod:`lineagebook.plans` compose them into the three published tables (history,
predecessors, current identifiers) and a family of reports.
"""

__all__ = ["config"]
