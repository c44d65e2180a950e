"""Domain-independent DataFrame operators that tolerate data skew, such as one key holding a third of the rows."""
