"""Operations for preparing language-model training data at scale.

Every operator takes and returns DataFrames.  ``quire.llm.jobs`` applies each
of them to the tables of a data folder.
"""
