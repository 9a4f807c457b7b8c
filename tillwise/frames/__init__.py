"""Domain-agnostic DataFrame utilities that help the operators scale."""
