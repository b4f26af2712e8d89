"""Reports on invocations triggered by table changes, and the objects they describe."""
