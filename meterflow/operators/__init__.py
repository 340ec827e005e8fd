"""DataFrame operators: parsing, core loading, balances, features and checks."""
