"""cohortspark: cohort biomarker analytics as Spark DataFrame jobs.

Assay, health-record, survey and genetic tables become analysis cohorts;
association, survival, prediction and statistical-genetics models then run
over every protein, outcome, lag, locus or trait pair as single Spark jobs.

Subpackages
-----------
sources    readers for the cohort tables (wide assay by explicit schema).
functions  column expressions: code normalisation, derived covariates,
           normal quantiles, and vectorised tail probabilities.
operators  DataFrame -> DataFrame building blocks (ranking, regression,
           survival, genetics, Mendelian randomisation, ...).
plans      whole jobs that read the tables under a data folder and return
           (and, where a job persists its output, write) result tables.
streaming  incremental maintenance of the first-diagnosis table.
"""

__version__ = "0.1.0"
