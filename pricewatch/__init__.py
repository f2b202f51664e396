"""Graphics-card price analytics on Spark.

A collector stores search result pages and the product cards on them; this
package turns them into a product catalogue and a price history, and answers
the questions a price-watching chat front end asks of them: latest prices,
budget searches, price drops, market summaries and under-priced offers found
by a fair-price model.

Layout:

* ``functions``  -- column expressions (price text, title features, patterns).
* ``sources``    -- table schemas and readers, stored-page card extraction,
  catalogue/history storage, model files, JDBC.
* ``operators``  -- reusable DataFrame operators (latest row per key,
  skew-split previous-row lookups, top-k, catalogue merge, dialog folding).
* ``plans``      -- the jobs themselves, DataFrame in, DataFrame out, plus a
  ``run_*(spark, tables_dir)`` form of each that reads the stored tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
