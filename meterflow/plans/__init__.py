"""Plans: the operators composed into the batch pipeline and its persistent form."""
