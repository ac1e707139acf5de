-- Staff with department and job title names.
SELECT s.id, s.user_name, s.dep_id, d.dep_name, s.jobs_id, j.sta_name
FROM staff s JOIN department d ON s.dep_id = d.id JOIN job_title j ON s.jobs_id = j.id
