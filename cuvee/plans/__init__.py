"""The named analyses, each a function of (spark, data folder) returning a DataFrame,
with reference SQL stating what each returns."""
