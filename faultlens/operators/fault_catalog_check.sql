-- The fault recipes, unchanged.
SELECT failure_type, target_files, mutation_prompt, pipeline_stage_override FROM fault_catalog
