"""The research data model and the DataFrame plans that build its tables. Plans never write data."""
