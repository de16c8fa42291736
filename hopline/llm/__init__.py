"""Operations for preparing language-model training data.

Every operator works on plain DataFrames, is independent of the rest of the
library and reads only the columns it is told to, so extra columns never
clash.  ``queries`` applies each one to the stored tables.
"""
