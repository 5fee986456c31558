"""Payment behaviour models. Predictive models are trained only on rows before a cutoff date."""
