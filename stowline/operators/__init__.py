"""Generic DataFrame operators, independent of the storage, account and shop domains."""
