"""faultlens: CI failure analytics and user-record jobs on Spark DataFrames.

The package turns CI failure records and log excerpts into a ranked list of
fault recipes (the golden dataset), answers analytic questions over the
failure history, and applies the create/get/delete request log of a user
service to a user table as bulk joins.  Every job is a lazy DataFrame plan
built from Spark built-ins; see ``faultlens.plans.jobs`` for one entry point
per job.
"""

__version__ = "0.1.0"
