SELECT * FROM manifests
