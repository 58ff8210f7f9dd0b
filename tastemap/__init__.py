"""tastemap: collaborative filtering of star ratings as Spark DataFrame plans.

Given a table of (user, business, stars) ratings, tastemap predicts the stars of
other user-business pairs with an item-based neighbourhood model (overlap or
Pearson weights) or a rank-k matrix factorisation (ALS), falls back to user
means, business means or a default for users and businesses it has not seen,
writes the sorted predictions and reports the error histogram and RMSE.

Every step is a DataFrame transformation that runs on the executors: no Python
UDF in a hot path and no data-sized result collected to the driver.

Sub-packages:

* ``sources``   - table readers, the CSV reader and the prediction writer
* ``functions`` - column expressions (rounding, bounding, bands, ID hash, CSV split)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - whole jobs and reports, each a function of (spark, folder)
* ``streaming`` - Structured Streaming versions of the upserts, ingest and scoring
"""

__version__ = "0.1.0"
