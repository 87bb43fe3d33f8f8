"""Bilingual wiki analytics on Spark.

The package turns the page, link, category, redirect, view-log and list
inputs of two language editions of a wiki (English = 0, Chinese = 1) into a
bilingual corpus, a levelled category hierarchy, page-view totals, page
profiles and a keyword-page-category graph.  Every job is a plain
DataFrame-to-DataFrame function; nothing is collected to the driver.

Layout:

* ``sources``   readers of the raw inputs and writers of derived tables
* ``functions`` column expressions shared by the jobs (title keys, decoding,
  tokens, strict integers)
* ``operators`` the jobs themselves, one module per subject
* ``plans``     the ``Corpus`` that wires the jobs over one input folder, the
  whole-job drivers that save tables, and one entry point per query
* ``streaming`` Structured Streaming ingestion of arriving view logs
"""

from duowiki.session import get_session, shared_dir, use_checkpoint_dir

__all__ = ["get_session", "shared_dir", "use_checkpoint_dir"]
