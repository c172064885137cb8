"""Models trained on editor labels, reviewed customer pairs and the validation log.

Each model is trained only on data before a cutoff and evaluated on data after it.
"""
