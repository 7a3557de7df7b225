-- uses: project_list=promote_annotations, bootstrap_list
SELECT * FROM bootstrap_list
