"""Operations for preparing language-model training data on Spark.

Every operator takes and returns DataFrames; ``trialguard.llm.jobs`` holds the
jobs that apply them to the tables of a folder. Nothing else in the library
depends on this subpackage.
"""
