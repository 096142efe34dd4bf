"""Models trained on the full trip dataset using aggregations."""
