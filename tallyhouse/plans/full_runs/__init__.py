"""Full pipeline jobs: one writes all text outputs, the other builds all warehouse tables."""
