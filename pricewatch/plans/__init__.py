"""The jobs: DataFrame-to-DataFrame functions and their ``run_*`` table forms."""
